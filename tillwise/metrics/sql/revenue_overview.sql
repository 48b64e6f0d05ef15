WITH sold AS (
    SELECT date, website_name,
           sum(revenue) FILTER (is_member) AS member_revenue,
           count(order_id) FILTER (is_member) AS member_orders,
           sum(revenue) FILTER (NOT is_member) AS not_member_revenue,
           count(order_id) FILTER (NOT is_member) AS not_member_orders
    FROM order_record
    WHERE is_member IS NOT NULL
    GROUP BY ALL
), registered AS (
    SELECT register_date AS date, website_name, count(member_id) AS members
    FROM member_info
    WHERE is_member
    GROUP BY ALL
)
SELECT date, website_name,
       coalesce(member_revenue, 0)::DECIMAL(28, 2) AS member_revenue,
       coalesce(member_orders, 0) AS member_orders,
       coalesce(not_member_revenue, 0)::DECIMAL(28, 2) AS not_member_revenue,
       coalesce(not_member_orders, 0) AS not_member_orders,
       coalesce(members, 0) AS new_member_count,
       (sum(coalesce(members, 0)) OVER site)::BIGINT AS member_count
FROM sold FULL JOIN registered USING (date, website_name)
WHERE date IS NOT NULL AND website_name IS NOT NULL
WINDOW site AS (PARTITION BY website_name ORDER BY date)
