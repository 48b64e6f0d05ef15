WITH sold AS (
    SELECT product_id, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM purchase_record
    WHERE product_id IS NOT NULL AND date > (
        SELECT max(date) - INTERVAL 1 YEAR FROM purchase_record WHERE product_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER best AS rank,
       (sum(sales) OVER best)::DECIMAL(28, 2) AS cumulative_sales,
       if(sum(sales) OVER () > 0, cumulative_sales / sum(sales) OVER (), NULL) AS cumulative_share,
       rank <= count(*) OVER () // 5 AS in_top_fifth
FROM sold
WINDOW best AS (ORDER BY sales DESC, product_id)
