SELECT max(date) AS date FROM purchase_record WHERE product_id IS NOT NULL
