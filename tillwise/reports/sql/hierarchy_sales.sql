SELECT date_trunc('month', date)::DATE AS month,
       CASE grouping(business_id, category_id, brand_id)
            WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'business' ELSE 'total'
       END AS level,
       business_id, category_id, brand_id, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS sales,
       count(DISTINCT order_id) AS orders, count(DISTINCT member_id) AS buyers_count
FROM purchase_record LEFT JOIN product_info USING (product_id)
WHERE date IS NOT NULL
GROUP BY month, ROLLUP (business_id, category_id, brand_id)
