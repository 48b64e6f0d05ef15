SELECT date, website_name, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
       count(order_id) AS orders
FROM order_record
WHERE date IS NOT NULL AND website_name IS NOT NULL
GROUP BY ALL
