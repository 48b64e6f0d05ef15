SELECT member_id, register_date AS date, gender, birth_date, city, region, website_name
FROM member_info
WHERE is_member
