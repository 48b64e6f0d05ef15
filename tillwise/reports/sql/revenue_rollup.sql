WITH dated AS (
    SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month
    FROM order_record
    WHERE date IS NOT NULL AND website_name IS NOT NULL AND is_member IS NOT NULL
)
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
            WHEN website_name IS NULL THEN 'month' ELSE 'site' END AS level,
       year, month, website_name,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(revenue) FILTER (is_member), 0)::DECIMAL(28, 2) AS member_revenue,
       count(order_id) AS orders,
       count(DISTINCT member_id) FILTER (is_member) AS buyers,
       coalesce(sum(revenue), 0) / nullif(count(order_id), 0) AS average_order
FROM dated
GROUP BY ROLLUP (year, month, website_name)
HAVING count(*) > 0
