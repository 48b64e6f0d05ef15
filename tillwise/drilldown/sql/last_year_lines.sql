SELECT * EXCLUDE loaded_at,
       CASE (max(date) OVER () - date) // 90 WHEN 0 THEN 'current' WHEN 1 THEN 'previous'
       END AS period
FROM purchase_record
WHERE product_id IS NOT NULL
QUALIFY date > max(date) OVER () - INTERVAL 1 YEAR
