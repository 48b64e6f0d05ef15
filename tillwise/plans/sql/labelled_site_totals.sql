SELECT if(website_name = '0', 'stores', 'owner''s site') AS label, date,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders
FROM order_record
WHERE website_name IN ('0', 'web') AND date IS NOT NULL
GROUP BY ALL
