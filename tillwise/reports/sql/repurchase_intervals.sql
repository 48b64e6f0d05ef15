WITH gaps AS (
    SELECT date_trunc('month', date)::DATE AS month, website_name,
           date - lag(date) OVER (PARTITION BY member_id, website_name ORDER BY date) AS gap
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL AND website_name IS NOT NULL
)
SELECT month, website_name, count(*) AS gaps, avg(gap) AS mean_days,
       list(gap ORDER BY gap)[(count(*) * 25 + 99) // 100]::INTEGER AS p25_days,
       list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100]::INTEGER AS median_days,
       list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100]::INTEGER AS p90_days,
       count(*) FILTER (gap <= 30) AS within_30_days
FROM gaps
WHERE gap IS NOT NULL
GROUP BY month, website_name
