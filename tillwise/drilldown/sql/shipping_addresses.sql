SELECT order_id, date, city AS shipping_city, region AS shipping_region FROM order_record
