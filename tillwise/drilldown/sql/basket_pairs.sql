WITH contents AS (
    SELECT DISTINCT date, website_name IS DISTINCT FROM '0' AS is_online, order_id, product_id
    FROM purchase_record
)
SELECT date, is_online, order_id, a.product_id AS item_1, b.product_id AS item_2
FROM contents a JOIN contents b USING (date, is_online, order_id)
WHERE a.product_id < b.product_id
