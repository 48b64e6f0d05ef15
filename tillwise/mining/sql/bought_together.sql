WITH contents AS (
    SELECT (date, website_name IS DISTINCT FROM '0', order_id) AS basket, product_id,
           count(*) OVER (PARTITION BY product_id) AS sold_in
    FROM purchase_record
    WHERE date IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY basket, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS baskets,
           baskets / (a.sold_in + b.sold_in - baskets) AS similarity
    FROM contents a JOIN contents b USING (basket)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.sold_in, b.sold_in
)
SELECT product_id, (row_number() OVER typical)::INTEGER AS rank, partner_id, baskets, similarity
FROM pairs
WINDOW typical AS (PARTITION BY product_id ORDER BY similarity DESC, baskets DESC, partner_id)
QUALIFY rank <= 5
