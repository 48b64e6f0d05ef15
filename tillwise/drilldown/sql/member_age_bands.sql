SELECT o.member_id, date, o.website_name IS DISTINCT FROM '0' AS is_online, birth_date,
       round((date - birth_date) / 365)::INTEGER AS age,
       CASE WHEN age < 0 THEN NULL WHEN age <= 15 THEN '<16' WHEN age <= 25 THEN '16-25'
            WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
            WHEN age <= 65 THEN '56-65' WHEN age <= 150 THEN '>65' END AS age_group
FROM order_record o LEFT JOIN member_info m ON m.member_id = o.member_id AND m.is_member
WHERE o.is_member AND date IS NOT NULL
GROUP BY o.member_id, date, is_online, gender, birth_date, register_date
