SELECT *
FROM (
    SELECT date, website_name, revenue AS member_revenue,
           (order_id IS NOT NULL)::BIGINT AS member_orders
    FROM order_record WHERE is_member
    UNION ALL BY NAME
    SELECT date, website_name, revenue AS not_member_revenue,
           (order_id IS NOT NULL)::BIGINT AS not_member_orders
    FROM order_record WHERE NOT is_member
    UNION ALL BY NAME
    SELECT register_date AS date, website_name, (member_id IS NOT NULL)::BIGINT AS new_member_count
    FROM member_info WHERE is_member
)
WHERE date IS NOT NULL AND website_name IS NOT NULL
