WITH homes AS (
    SELECT DISTINCT member_id, region AS home_region
    FROM member_info
    WHERE is_member AND region IS NOT NULL
)
SELECT home_region, region AS shipping_region,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       count(DISTINCT member_id) AS members,
       count(order_id) / nullif(sum(count(order_id)) OVER (PARTITION BY home_region), 0) AS share
FROM order_record JOIN homes USING (member_id)
WHERE is_member AND region IS NOT NULL
GROUP BY home_region, region
