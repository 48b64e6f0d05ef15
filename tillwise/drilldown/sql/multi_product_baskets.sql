SELECT date, website_name IS DISTINCT FROM '0' AS is_online, order_id,
       count(DISTINCT product_id) AS size
FROM purchase_record
WHERE date IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
HAVING size > 1
