WITH timed AS (
    SELECT *, isodow(date) AS weekday, time[:2]::INTEGER AS hour,
           website_name IS DISTINCT FROM '0' AS is_online
    FROM order_record
    WHERE date IS NOT NULL AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), span AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM timed
), week AS (
    SELECT (i // 24 + 1)::INTEGER AS weekday, (i % 24)::INTEGER AS hour,
           (SELECT count(*) FROM span WHERE isodow(day) = i // 24 + 1)::INTEGER AS days
    FROM range(168) hours(i)
)
SELECT weekday, hour,
       coalesce(sum(revenue) FILTER (NOT is_online), 0)::DECIMAL(28, 2) AS store_revenue,
       coalesce(sum(revenue) FILTER (is_online), 0)::DECIMAL(28, 2) AS online_revenue,
       count(order_id) FILTER (NOT is_online) AS store_orders,
       count(order_id) FILTER (is_online) AS online_orders,
       days, coalesce(sum(revenue), 0) / nullif(days, 0) AS average_revenue
FROM week LEFT JOIN timed USING (weekday, hour)
GROUP BY weekday, hour, days
