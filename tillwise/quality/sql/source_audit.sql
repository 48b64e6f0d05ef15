WITH counted AS (
    SELECT 'order_record' AS table_name, count(*) AS total_rows,
           count(*) - count(order_id) AS null_id,
           count(*) - count(DISTINCT o) AS repeated_row,
           count(order_id) - count(DISTINCT order_id) AS repeated_id,
           count(*) - count(date) AS null_date,
           count(*) - count(*) FILTER (
               regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           ) AS bad_time,
           count(*) - count(is_member) AS null_is_member,
           count(member_id) FILTER (is_member AND NOT EXISTS (
               FROM member_info m WHERE m.member_id = o.member_id AND m.is_member
           )) AS unknown_member
    FROM order_record o
    UNION ALL BY NAME
    SELECT 'purchase_record' AS table_name, count(*) AS total_rows,
           count(*) - count(order_id) AS null_id,
           count(*) - count(DISTINCT l) AS repeated_row,
           count(*) - count(date) AS null_date,
           count(order_id) FILTER (
               NOT EXISTS (FROM order_record o WHERE o.order_id = l.order_id)
           ) AS unknown_order,
           count(product_id) FILTER (
               NOT EXISTS (FROM product_info p WHERE p.product_id = l.product_id)
           ) AS unknown_product
    FROM purchase_record l
    UNION ALL BY NAME
    SELECT 'member_info' AS table_name, count(*) AS total_rows,
           count(*) - count(member_id) AS null_id,
           count(*) - count(DISTINCT m) AS repeated_row,
           count(member_id) - count(DISTINCT member_id) AS repeated_id
    FROM member_info m
    UNION ALL BY NAME
    SELECT 'product_info' AS table_name, count(*) AS total_rows,
           count(*) - count(product_id) AS null_id,
           count(*) - count(DISTINCT p) AS repeated_row,
           count(product_id) - count(DISTINCT product_id) AS repeated_id
    FROM product_info p
)
SELECT table_name, check_name, failing_rows, total_rows
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows))
    INTO NAME check_name VALUE failing_rows
)
