SELECT date, website_name IS DISTINCT FROM '0' AS is_online, brand_id,
       coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales,
       count(DISTINCT order_id) AS orders, count(DISTINCT member_id) AS buyers_count
FROM purchase_record JOIN product_info USING (product_id)
WHERE date IS NOT NULL AND brand_id IS NOT NULL
GROUP BY ALL
