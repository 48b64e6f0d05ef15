WITH contents AS (
    SELECT DISTINCT item, date, website_name IS DISTINCT FROM '0' AS is_online, order_id, item_id
    FROM (SELECT * FROM purchase_record LEFT JOIN product_info USING (product_id))
    UNPIVOT (item_id FOR item IN (
        product_id AS product, brand_id AS brand, category_id AS category, business_id AS business
    ))
    WHERE item IN (SELECT item FROM product_item)
)
SELECT item, date, is_online, a.item_id AS item_1, b.item_id AS item_2, count(*) AS orders
FROM contents a JOIN contents b USING (item, date, is_online, order_id)
WHERE a.item_id < b.item_id
GROUP BY ALL
