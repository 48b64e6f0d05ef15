WITH days AS (
    SELECT date, website_name FROM order_record WHERE is_member IS NOT NULL
    UNION
    SELECT register_date, website_name FROM member_info WHERE is_member
)
SELECT *, (
    SELECT count(member_id)
    FROM member_info m
    WHERE m.is_member AND m.website_name = days.website_name AND m.register_date <= days.date
) AS member_count
FROM days
WHERE date IS NOT NULL AND website_name IS NOT NULL
