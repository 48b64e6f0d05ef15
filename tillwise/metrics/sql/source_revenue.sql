SELECT date, true AS is_online, source, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM order_record
WHERE website_name IS DISTINCT FROM '0' AND is_member AND date IS NOT NULL AND source IS NOT NULL
GROUP BY date, source
UNION ALL
SELECT date, false, if(is_member, '會員', '非會員'), coalesce(sum(revenue), 0)::DECIMAL(28, 2)
FROM order_record
WHERE website_name = '0' AND is_member IS NOT NULL AND date IS NOT NULL
GROUP BY date, is_member
