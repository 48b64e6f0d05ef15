WITH paid AS (
    SELECT order_id, (coalesce(sum(revenue), 0) * 100)::HUGEINT AS cents
    FROM order_record
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT order_id, product_id, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales
    FROM purchase_record
    GROUP BY ALL
), weighted AS (
    SELECT *, if(bool_or(sales <> 0) OVER (PARTITION BY order_id), abs(sales) * 100, 1)::HUGEINT
              AS weight
    FROM paid LEFT JOIN sold USING (order_id)
), parts AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER (PARTITION BY order_id) AS part,
           abs(cents) * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM weighted
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, product_id)
              <= abs(cents) - sum(part) OVER (PARTITION BY order_id) AS gets_a_cent
    FROM parts
)
SELECT order_id, product_id, sales,
       ((sign(cents) * (part + gets_a_cent::INTEGER))::DECIMAL(28) * 0.01)::DECIMAL(28, 2)
       AS allocated_revenue
FROM placed
