WITH sold AS (
    SELECT item, date_trunc('month', date)::DATE AS month,
           website_name IS DISTINCT FROM '0' AS is_online, item_id,
           coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM (SELECT * FROM purchase_record LEFT JOIN product_info USING (product_id))
    UNPIVOT (item_id FOR item IN (
        product_id AS product, brand_id AS brand, category_id AS category, business_id AS business
    ))
    WHERE date IS NOT NULL AND item IN (SELECT item FROM product_item)
    GROUP BY ALL
)
SELECT item, month, is_online,
       (row_number() OVER (market ORDER BY sales DESC, item_id))::INTEGER AS rank, item_id, sales,
       if(sum(sales) OVER market > 0, sales / sum(sales) OVER market, NULL) AS share
FROM sold
WINDOW market AS (PARTITION BY item, month, is_online)
QUALIFY rank <= 10
