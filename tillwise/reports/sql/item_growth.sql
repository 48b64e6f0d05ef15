WITH dated AS (
    SELECT *, max(date) OVER () - date AS age
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL AND date IS NOT NULL
), periods AS (
    SELECT item, item_id,
           (sum(coalesce(sales, 0)) FILTER (age >= 90))::DECIMAL(28, 2) AS previous_sales,
           (sum(coalesce(sales, 0)) FILTER (age < 90))::DECIMAL(28, 2) AS current_sales
    FROM dated UNPIVOT (item_id FOR item IN (
        product_id AS product, brand_id AS brand, category_id AS category, business_id AS business
    ))
    WHERE age < 180 AND item IN (SELECT item FROM product_item)
    GROUP BY ALL
)
SELECT *,
       coalesce(current_sales, 1) * 100 / nullif(coalesce(previous_sales, 1) * 100, 0) AS ratio,
       coalesce(ratio >= 1.5, coalesce(current_sales, 1) > 0) AS is_growing
FROM periods
