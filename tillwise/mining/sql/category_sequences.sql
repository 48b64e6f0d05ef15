WITH bought AS (
    SELECT DISTINCT member_id, category_id, date
    FROM purchase_record JOIN product_info USING (product_id)
    WHERE member_id IS NOT NULL AND date IS NOT NULL AND category_id IS NOT NULL
), spans AS (
    SELECT member_id, category_id, min(date) AS first_day, max(date) AS last_day
    FROM bought
    GROUP BY ALL
), followed AS (
    SELECT member_id, a.category_id AS a, b.category_id AS b, NULL AS c
    FROM spans a JOIN spans b USING (member_id)
    WHERE a.first_day < b.last_day
    UNION
    SELECT member_id, a.category_id, b.category_id, c.category_id
    FROM spans a JOIN bought b USING (member_id) JOIN spans c USING (member_id)
    WHERE a.first_day < b.date AND b.date < c.last_day
), population AS (
    SELECT count(DISTINCT member_id) AS n FROM bought
)
SELECT '[' || concat_ws(', ', a, b, c) || ']' AS categories, if(c IS NULL, 2, 3) AS size,
       count(*) AS buyers, count(*) / (SELECT n FROM population) AS support
FROM followed
GROUP BY a, b, c
HAVING count(*) >= 5 AND count(*) * 50 >= (SELECT n FROM population)
