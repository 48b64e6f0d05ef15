SELECT *
FROM product_info p
WHERE NOT EXISTS (
    FROM purchase_record l
    WHERE l.product_id = p.product_id AND l.date > (
        SELECT max(date) - INTERVAL 1 YEAR FROM purchase_record WHERE product_id IS NOT NULL
    )
)
