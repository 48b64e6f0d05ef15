SELECT register_date AS date, website_name, count(member_id) AS new_member_count
FROM member_info
WHERE is_member AND register_date IS NOT NULL AND website_name IS NOT NULL
GROUP BY ALL
