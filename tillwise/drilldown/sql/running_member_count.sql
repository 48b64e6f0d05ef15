SELECT DISTINCT register_date AS date, website_name,
       count(member_id) OVER (PARTITION BY website_name, register_date) AS new_member_count,
       count(member_id) OVER (PARTITION BY website_name ORDER BY register_date) AS member_count
FROM member_info
WHERE is_member AND register_date IS NOT NULL AND website_name IS NOT NULL
