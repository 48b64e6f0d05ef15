SELECT product_id
FROM purchase_record
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY max(date) > max(max(date)) OVER () - INTERVAL 1 YEAR
