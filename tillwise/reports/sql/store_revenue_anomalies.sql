WITH daily AS (
    SELECT source AS store_id, date, coalesce(sum(revenue), 0) AS revenue
    FROM order_record
    WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY store_id
), series AS (
    SELECT store_id, date, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue,
           daily.revenue IS NOT NULL AS has_orders
    FROM days LEFT JOIN daily USING (store_id, date)
), compared AS (
    SELECT s.*, avg(p.revenue) AS baseline, stddev_samp(p.revenue) AS spread,
           avg(s.revenue - p.revenue) AS distance
    FROM series s JOIN series p ON p.store_id = s.store_id AND s.date - p.date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) = 28
)
SELECT store_id, date, revenue, baseline, spread,
       CASE WHEN distance > 3 * spread THEN 'high'
            WHEN distance < -3 * spread THEN 'low' ELSE 'normal' END AS flag,
       has_orders
FROM compared
