WITH counted AS (
    SELECT 'orders' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE loaded_at))
    FROM order_record
    UNION ALL BY NAME
    SELECT 'member_orders' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE loaded_at))
    FROM order_record WHERE is_member
    UNION ALL BY NAME
    SELECT 'members' AS dataset, count(*) AS row_count, count(register_date) AS date,
           count(COLUMNS(* EXCLUDE (is_member, register_date)))
    FROM member_info WHERE is_member
    UNION ALL BY NAME
    SELECT 'purchases' AS dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE loaded_at))
    FROM (SELECT * FROM purchase_record LEFT JOIN product_info USING (product_id))
    UNION ALL BY NAME
    SELECT 'items' AS dataset, count(*) AS row_count, count(item) AS item
    FROM product_item
)
SELECT dataset, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled)
