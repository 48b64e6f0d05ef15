WITH activity AS (
    SELECT register_date AS date, website_name, member_id
    FROM member_info WHERE is_member AND member_id IS NOT NULL
    UNION ALL
    SELECT date, website_name, NULL FROM order_record WHERE is_member AND member_id IS NOT NULL
)
SELECT date, website_name,
       concat('[', string_agg(member_id, ', ' ORDER BY member_id), ']') AS registered_members
FROM activity
WHERE date IS NOT NULL AND website_name IS NOT NULL
GROUP BY ALL
