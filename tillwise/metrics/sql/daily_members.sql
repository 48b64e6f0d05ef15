WITH activity AS (
    SELECT register_date AS date, website_name, member_id AS registrant, NULL AS buyer
    FROM member_info
    WHERE is_member
    UNION ALL
    SELECT date, website_name, NULL, if(is_member, member_id, NULL)
    FROM order_record
    WHERE is_member IS NOT NULL
)
SELECT date, website_name,
       (sum(count(registrant)) OVER site)::BIGINT AS member_count,
       concat('[', string_agg(registrant, ', ' ORDER BY registrant), ']') AS registered_members,
       concat('[', string_agg(buyer, ', ' ORDER BY buyer), ']') AS consumed_members
FROM activity
WHERE date IS NOT NULL AND website_name IS NOT NULL
GROUP BY date, website_name
WINDOW site AS (PARTITION BY website_name ORDER BY date)
