WITH profiled AS (
    SELECT member_id, order_id, revenue, gender,
           o.website_name IS DISTINCT FROM '0' AS is_online,
           round((date - birth_date) / 365) AS age,
           CASE WHEN age < 0 THEN NULL WHEN age <= 15 THEN '<16' WHEN age <= 25 THEN '16-25'
                WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
                WHEN age <= 65 THEN '56-65' WHEN age <= 150 THEN '>65' END AS age_group,
           coalesce(date - register_date <= 30, false) AS is_new_member
    FROM order_record o JOIN member_info m USING (member_id)
    WHERE o.is_member AND m.is_member AND date IS NOT NULL AND gender IS NOT NULL
)
SELECT grouping(is_online, gender, age_group, is_new_member)::INTEGER AS rolled_up,
       is_online, gender, age_group, is_new_member,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       count(DISTINCT member_id) AS members
FROM profiled
GROUP BY CUBE (is_online, gender, age_group, is_new_member)
HAVING count(*) > 0
