SELECT * EXCLUDE loaded_at FROM order_record WHERE website_name IS DISTINCT FROM '0'
