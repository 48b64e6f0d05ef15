SELECT date, source AS store_id, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM order_record
WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
GROUP BY ALL
