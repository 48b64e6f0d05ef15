SELECT * EXCLUDE (loaded_at, website_name), website_name IS DISTINCT FROM '0' AS is_online
FROM order_record
