SELECT DISTINCT item,
       coalesce(item IN ('product', 'brand', 'category', 'business'), false) AS is_valid,
       CASE item WHEN 'product' THEN (SELECT count(DISTINCT product_id) FROM product_info)
                 WHEN 'brand' THEN (SELECT count(DISTINCT brand_id) FROM product_info)
                 WHEN 'category' THEN (SELECT count(DISTINCT category_id) FROM product_info)
                 WHEN 'business' THEN (SELECT count(DISTINCT business_id) FROM product_info)
                 ELSE 0 END AS ids
FROM product_item
