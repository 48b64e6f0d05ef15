WITH item_lines AS (
    SELECT * FROM (SELECT * FROM purchase_record LEFT JOIN product_info USING (product_id))
    UNPIVOT (item_id FOR item IN (
        product_id AS product, brand_id AS brand, category_id AS category, business_id AS business
    ))
)
SELECT item, date, website_name IS DISTINCT FROM '0' AS is_online, item_id,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales,
       count(DISTINCT order_id) AS orders, count(DISTINCT member_id) AS buyers_count
FROM item_lines
WHERE date IS NOT NULL AND item IN (SELECT item FROM product_item)
GROUP BY ALL
