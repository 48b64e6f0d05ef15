WITH contents AS (
    SELECT DISTINCT date, website_name IS DISTINCT FROM '0' AS is_online, order_id, category_id
    FROM purchase_record JOIN product_info USING (product_id)
)
SELECT date, is_online, a.category_id AS category_1, b.category_id AS category_2, count(*) AS orders
FROM contents a JOIN contents b USING (date, is_online, order_id)
WHERE a.category_id < b.category_id
GROUP BY ALL
