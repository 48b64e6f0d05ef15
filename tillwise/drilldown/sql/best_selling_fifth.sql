WITH sold AS (
    SELECT product_id, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL AND date > (
        SELECT max(date) - INTERVAL 1 YEAR FROM purchase_record WHERE product_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY sales DESC, product_id) AS rank
FROM sold
QUALIFY rank <= count(*) OVER () // 5
