WITH registered AS (
    SELECT register_date AS date, website_name, member_id, count(*) AS registrations
    FROM member_info WHERE is_member GROUP BY ALL
), bought AS (
    SELECT date, website_name, member_id, count(*) AS orders
    FROM order_record WHERE is_member GROUP BY ALL
)
SELECT date, website_name, member_id,
       coalesce(registrations, 0) AS registrations, coalesce(orders, 0) AS orders
FROM registered FULL JOIN bought USING (date, website_name, member_id)
WHERE date IS NOT NULL AND website_name IS NOT NULL AND member_id IS NOT NULL
