WITH registered AS (
    SELECT register_date AS date, website_name, count(member_id) AS registrations
    FROM member_info WHERE is_member GROUP BY ALL
), bought AS (
    SELECT date, website_name, count(member_id) FILTER (is_member) AS orders
    FROM order_record WHERE is_member IS NOT NULL GROUP BY ALL
)
SELECT date, website_name, coalesce(sum(registrations) OVER site, 0)::BIGINT AS member_count,
       coalesce(registrations, 0)::INTEGER AS listed_registrations,
       coalesce(orders, 0)::INTEGER AS listed_orders
FROM registered FULL JOIN bought USING (date, website_name)
WHERE date IS NOT NULL AND website_name IS NOT NULL
WINDOW site AS (PARTITION BY website_name ORDER BY date)
