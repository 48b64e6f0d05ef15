SELECT date, website_name IS DISTINCT FROM '0' AS is_online, city, region,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       'shipping' AS type
FROM order_record
WHERE is_member AND date IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
