WITH visits AS (
    SELECT member_id, date, unnest([if(website_name = '0', 'store', 'online'), 'all']) AS channel
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
), days AS (
    SELECT day, unnest(['store', 'online', 'all']) AS channel
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM visits
    )
)
SELECT day AS date, days.channel,
       count(DISTINCT member_id) FILTER (v.date = day) AS active_1d,
       count(DISTINCT member_id) FILTER (v.date > day - 7) AS active_7d,
       count(DISTINCT member_id) FILTER (v.date > day - 30) AS active_30d,
       count(DISTINCT member_id) AS active_90d
FROM days LEFT JOIN visits v ON v.channel = days.channel AND v.date BETWEEN day - 89 AND day
GROUP BY day, days.channel
