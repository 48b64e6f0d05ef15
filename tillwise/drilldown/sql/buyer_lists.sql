SELECT date, website_name, list(member_id ORDER BY member_id)::TEXT AS consumed_members
FROM order_record
WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL AND website_name IS NOT NULL
GROUP BY ALL
