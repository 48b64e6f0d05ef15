SELECT date, time[:2]::INTEGER AS hour, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM order_record
WHERE website_name = '0' AND date IS NOT NULL
  AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
GROUP BY ALL
