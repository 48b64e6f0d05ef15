SELECT date, website_name, time[:2]::INTEGER AS hour,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders
FROM order_record
WHERE is_member AND date IS NOT NULL AND website_name IS NOT NULL
  AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
GROUP BY ALL
