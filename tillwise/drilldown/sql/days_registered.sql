SELECT o.member_id, date, o.website_name IS DISTINCT FROM '0' AS is_online, register_date,
       (date - register_date)::INTEGER AS days_registered
FROM order_record o LEFT JOIN member_info m ON m.member_id = o.member_id AND m.is_member
WHERE o.is_member AND date IS NOT NULL
GROUP BY o.member_id, date, is_online, gender, birth_date, register_date
