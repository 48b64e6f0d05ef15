WITH profiled AS (
    SELECT o.*, m.gender, m.register_date, round((o.date - m.birth_date) / 365) AS age
    FROM order_record o JOIN member_info m USING (member_id)
    WHERE o.is_member AND m.is_member AND o.date IS NOT NULL AND m.gender IS NOT NULL
)
SELECT date, website_name IS DISTINCT FROM '0' AS is_online, member_id, gender,
       CASE WHEN age < 0 THEN NULL WHEN age <= 15 THEN '<16' WHEN age <= 25 THEN '16-25'
            WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
            WHEN age <= 65 THEN '56-65' WHEN age <= 150 THEN '>65' END AS age_group,
       coalesce(date - register_date <= 30, false) AS is_new_member,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders
FROM profiled
GROUP BY ALL
