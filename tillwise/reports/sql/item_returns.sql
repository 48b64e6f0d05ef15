SELECT item, item_id, count(*) FILTER (sales > 0) AS sold_lines,
       count(*) FILTER (sales < 0) AS returned_lines,
       coalesce(sum(sales) FILTER (sales > 0), 0)::DECIMAL(28, 2) AS gross_sales,
       coalesce(sum(-sales) FILTER (sales < 0), 0)::DECIMAL(28, 2) AS refunds,
       refunds / nullif(gross_sales, 0) AS return_rate
FROM (SELECT * FROM purchase_record LEFT JOIN product_info USING (product_id))
UNPIVOT (item_id FOR item IN (
    product_id AS product, brand_id AS brand, category_id AS category, business_id AS business
))
WHERE date IS NOT NULL
GROUP BY item, item_id
