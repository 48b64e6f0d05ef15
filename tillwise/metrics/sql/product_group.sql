WITH dated AS (
    SELECT product_id, date, coalesce(sales, 0) AS sales, max(date) OVER () AS latest
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    WHERE product_id IS NOT NULL AND date IS NOT NULL
), sold AS (
    SELECT product_id,
           row_number() OVER (ORDER BY sum(sales) DESC, product_id) <= count(*) OVER () // 5 AS hot,
           coalesce(sum(sales) FILTER (latest - date < 90), 1) * 100 AS cents_now,
           coalesce(sum(sales) FILTER (latest - date BETWEEN 90 AND 179), 1) * 100 AS cents_before
    FROM dated
    WHERE date > latest - INTERVAL 1 YEAR
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN hot IS NULL THEN '未購買'
            WHEN hot THEN '熱銷'
            WHEN if(cents_before = 0, cents_now > 0, cents_now / cents_before >= 1.5) THEN '成長'
            ELSE '小眾' END AS "group"
FROM product_info LEFT JOIN sold USING (product_id)
