SELECT *, count(*) OVER versions AS copies, min(loaded_at) OVER versions AS first_loaded_at
FROM order_record
WHERE order_id IS NOT NULL
WINDOW versions AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, date DESC, time DESC, website_name DESC, source DESC, is_member DESC,
             member_id DESC, city DESC, region DESC, revenue DESC
) = 1
