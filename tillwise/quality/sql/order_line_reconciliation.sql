WITH headers AS (
    SELECT order_id, count(*) AS order_rows, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM order_record GROUP BY ALL
), details AS (
    SELECT order_id, count(*) AS line_rows, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM purchase_record GROUP BY ALL
)
SELECT order_id,
       CASE WHEN sales IS NULL THEN 'no_lines'
            WHEN revenue IS NULL THEN 'no_order' ELSE 'different' END AS status,
       coalesce(order_rows, 0) AS order_rows, coalesce(line_rows, 0) AS line_rows, revenue, sales,
       (coalesce(revenue, 0) - coalesce(sales, 0))::DECIMAL(28, 2) AS difference
FROM headers FULL JOIN details USING (order_id)
WHERE order_id IS NOT NULL AND revenue IS DISTINCT FROM sales
