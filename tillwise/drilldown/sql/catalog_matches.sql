SELECT order_id, date, website_name, member_id, line.product_id, sales,
       brand_id, category_id, business_id, listed.product_id IS NOT NULL AS is_catalogued
FROM purchase_record line LEFT JOIN product_info listed ON line.product_id = listed.product_id
