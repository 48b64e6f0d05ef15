WITH dated AS (
    SELECT product_id, coalesce(sales, 0) AS sales, max(date) OVER () - date AS age
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT product_id,
       (sum(sales) FILTER (age BETWEEN 90 AND 179))::DECIMAL(28, 2) AS previous_sales,
       (sum(sales) FILTER (age < 90))::DECIMAL(28, 2) AS current_sales
FROM dated
GROUP BY product_id
HAVING if(
    previous_sales = 0,
    coalesce(current_sales, 1) > 0,
    coalesce(current_sales, 1) * 100 / (coalesce(previous_sales, 1) * 100) >= 1.5
)
