WITH moments AS (
    SELECT max(date) - unnest([0, 90, 180, 270]) AS as_of
    FROM purchase_record
    WHERE product_id IS NOT NULL
), dated AS (
    SELECT as_of, product_id, as_of - date AS age, coalesce(sales, 0) AS sales
    FROM purchase_record LEFT JOIN product_info USING (product_id)
    JOIN moments ON date > as_of - INTERVAL 1 YEAR AND date <= as_of
    WHERE product_id IS NOT NULL
), sold AS (
    SELECT as_of, product_id,
           row_number() OVER (PARTITION BY as_of ORDER BY sum(sales) DESC, product_id)
               <= count(*) OVER (PARTITION BY as_of) // 5 AS hot,
           coalesce(sum(sales) FILTER (age < 90), 1) * 100 AS cents_now,
           coalesce(sum(sales) FILTER (age BETWEEN 90 AND 179), 1) * 100 AS cents_before
    FROM dated
    GROUP BY as_of, product_id
), listed AS (
    SELECT DISTINCT product_id, as_of
    FROM product_info JOIN moments ON product_id IS NOT NULL AND as_of IS NOT NULL
)
SELECT product_id, as_of,
       CASE WHEN hot IS NULL THEN '未購買'
            WHEN hot THEN '熱銷'
            WHEN if(cents_before = 0, cents_now > 0, cents_now / cents_before >= 1.5) THEN '成長'
            ELSE '小眾' END AS "group",
       lag("group") OVER (PARTITION BY product_id ORDER BY as_of) AS previous_group
FROM listed LEFT JOIN sold USING (product_id, as_of)
