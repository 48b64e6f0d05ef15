WITH dated AS (
    SELECT product_id, date, coalesce(sales, 0) AS amount, max(date) OVER () AS latest
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL AND date IS NOT NULL
), sold AS (
    SELECT product_id, count(*) OVER () AS n,
           row_number() OVER (ORDER BY sum(amount) DESC, product_id) AS rank,
           sum(amount) AS sales,
           sum(amount) FILTER (latest - date BETWEEN 90 AND 179) AS previous_sales,
           sum(amount) FILTER (latest - date < 90) AS current_sales,
           coalesce(previous_sales, 1) * 100 AS cents_before,
           coalesce(current_sales, 1) * 100 AS cents_now
    FROM dated
    WHERE date > latest - INTERVAL 1 YEAR
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN rank IS NULL THEN '未購買'
            WHEN rank <= n // 5 THEN '熱銷'
            WHEN if(cents_before = 0, cents_now > 0, cents_now / cents_before >= 1.5) THEN '成長'
            ELSE '小眾' END AS "group",
       rank, COLUMNS('sales')::DECIMAL(28, 2)
FROM product_info LEFT JOIN sold USING (product_id)
