WITH placed AS (
    SELECT date, website_name, city, region, revenue, order_id, 'shipping' AS type
    FROM order_record
    WHERE is_member
    UNION ALL
    SELECT o.date, o.website_name, m.city, m.region, o.revenue, o.order_id, 'member'
    FROM order_record o JOIN member_info m ON o.member_id IS NOT DISTINCT FROM m.member_id
    WHERE o.is_member AND m.is_member
)
SELECT date, website_name IS DISTINCT FROM '0' AS is_online, city, region,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders, type
FROM placed
WHERE date IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
