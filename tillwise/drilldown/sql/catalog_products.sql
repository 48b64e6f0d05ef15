SELECT product_id FROM product_info
