WITH ids AS (
    SELECT 'order_record' AS table_name, column_name, value
    FROM order_record UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, member_id))
    UNION ALL
    SELECT 'purchase_record', column_name, value
    FROM purchase_record
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, member_id, product_id))
    UNION ALL
    SELECT 'member_info', 'member_id', member_id FROM member_info
    UNION ALL
    SELECT 'product_info', 'product_id', product_id FROM product_info
)
SELECT table_name, column_name, value::TEXT AS value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM ids
GROUP BY table_name, column_name, value
QUALIFY share >= 0.01
