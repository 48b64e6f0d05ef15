WITH homes AS (
    SELECT member_id, city, region, count(*) AS copies
    FROM member_info
    WHERE is_member AND city IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
)
SELECT o.member_id, date, website_name IS DISTINCT FROM '0' AS is_online,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       h.city, h.region, copies
FROM order_record o JOIN homes h ON h.member_id IS NOT DISTINCT FROM o.member_id
WHERE is_member AND date IS NOT NULL
GROUP BY ALL
