WITH arrivals AS (
    SELECT 'order_record' AS table_name, website_name, date, loaded_at, revenue AS amount
    FROM order_record
    UNION ALL
    SELECT 'purchase_record', website_name, date, loaded_at, sales FROM purchase_record
), delays AS (
    SELECT table_name, website_name IS DISTINCT FROM '0' AS is_online, amount,
           (loaded_at::DATE - date)::INTEGER AS delay_days,
           cume_dist() OVER (PARTITION BY table_name, is_online ORDER BY delay_days) AS arrived
    FROM arrivals
    WHERE date IS NOT NULL
)
SELECT table_name, is_online, delay_days, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, arrived AS arrived_share
FROM delays
GROUP BY ALL
