WITH dated AS (
    SELECT *, (max(date) OVER () - date) // 90 AS periods_back
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL
), totals AS (
    SELECT product_id, periods_back, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM dated
    GROUP BY ALL
)
SELECT product_id, p.sales AS previous_sales, c.sales AS current_sales
FROM (FROM totals WHERE periods_back = 1) p
FULL JOIN (FROM totals WHERE periods_back = 0) c USING (product_id)
