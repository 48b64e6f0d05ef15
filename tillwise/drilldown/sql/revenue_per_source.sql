SELECT date, source, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM order_record
WHERE date IS NOT NULL AND source IS NOT NULL
GROUP BY ALL
