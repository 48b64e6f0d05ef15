WITH contents AS (
    SELECT DISTINCT (date, website_name IS DISTINCT FROM '0', order_id) AS basket, product_id
    FROM purchase_record
    WHERE date IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sold_in,
           (SELECT count(DISTINCT basket) FROM contents) AS n
    FROM contents
)
SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS baskets,
       baskets / a.n AS support, baskets / a.sold_in AS confidence,
       confidence / (b.sold_in / a.n) AS lift
FROM counted a JOIN counted b USING (basket)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sold_in, b.sold_in, a.n
HAVING count(*) >= 3
