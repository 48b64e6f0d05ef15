SELECT date, website_name IS DISTINCT FROM '0' AS is_online, order_id,
       list(DISTINCT product_id ORDER BY product_id)::TEXT AS products,
       count(DISTINCT product_id)::INTEGER AS size
FROM purchase_record
WHERE date IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
