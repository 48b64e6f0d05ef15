WITH profiles AS (
    SELECT member_id, gender, birth_date, register_date, count(*) AS copies
    FROM member_info
    WHERE is_member
    GROUP BY ALL
)
SELECT member_id, date, website_name IS DISTINCT FROM '0' AS is_online,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       gender, birth_date, register_date, copies
FROM order_record LEFT JOIN profiles USING (member_id)
WHERE is_member AND date IS NOT NULL
GROUP BY ALL
