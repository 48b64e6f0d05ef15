SELECT * EXCLUDE loaded_at FROM order_record WHERE is_member
