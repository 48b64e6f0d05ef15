WITH registrations AS (
    SELECT member_id, register_date, website_name
    FROM member_info
    WHERE is_member AND member_id IS NOT NULL AND register_date IS NOT NULL
      AND website_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY register_date, website_name) = 1
), funnels AS (
    SELECT r.*, min(date) < register_date AS bought_before,
           count(DISTINCT date) FILTER (date BETWEEN register_date AND register_date + 30) AS days,
           min(date) FILTER (date >= register_date) - register_date AS wait
    FROM registrations r LEFT JOIN order_record o ON o.member_id = r.member_id AND o.is_member
    GROUP BY r.member_id, register_date, r.website_name
)
SELECT date_trunc('month', register_date)::DATE AS month, website_name, count(*) AS members,
       count(*) FILTER (bought_before) AS bought_before,
       count(*) FILTER (wait <= 30) AS converted, count(*) FILTER (days > 1) AS repeated,
       count(wait) AS ever_converted, avg(wait) AS mean_days_to_first
FROM funnels
GROUP BY ALL
