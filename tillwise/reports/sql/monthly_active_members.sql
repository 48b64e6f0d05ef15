WITH activity AS (
    SELECT register_date AS date, website_name, member_id AS registrant, NULL AS buyer
    FROM member_info
    WHERE is_member
    UNION ALL
    SELECT date, website_name, NULL, if(is_member, member_id, NULL)
    FROM order_record
    WHERE is_member IS NOT NULL
), months AS (
    SELECT date_trunc('month', date)::DATE AS month, website_name,
           count(DISTINCT buyer) AS active_members, count(DISTINCT registrant) AS new_members,
           count(DISTINCT coalesce(buyer, registrant)) AS either, count(registrant) AS registrations
    FROM activity
    WHERE date IS NOT NULL AND website_name IS NOT NULL
    GROUP BY ALL
)
SELECT month, website_name, active_members, new_members,
       active_members + new_members - either AS new_active_members,
       (sum(registrations) OVER (PARTITION BY website_name ORDER BY month))::BIGINT AS member_count,
       active_members / nullif(member_count, 0) AS active_rate
FROM months
