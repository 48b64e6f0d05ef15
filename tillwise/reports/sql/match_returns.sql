WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER history AS position, sum(sign(sales)) OVER history AS kept
    FROM purchase_record
    WHERE sales <> 0
    WINDOW history AS (
        PARTITION BY member_id, product_id
        ORDER BY date NULLS LAST, sales < 0, order_id NULLS LAST, sales
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT back.member_id, back.product_id, back.order_id, back.date, -back.sales AS refund,
       bought.order_id AS purchase_order_id, bought.date AS purchase_date,
       bought.sales AS purchase_sales, (back.date - bought.date)::INTEGER AS days_to_return
FROM lines back
LEFT JOIN lines bought
  ON bought.member_id = back.member_id AND bought.product_id = back.product_id
 AND bought.kept = back.kept + 1 AND bought.sales > 0
 AND bought.position < back.position AND bought.date <= back.date
WHERE back.sales < 0
QUALIFY row_number() OVER (
    PARTITION BY back.member_id, back.product_id, back.position ORDER BY bought.position DESC
) = 1
