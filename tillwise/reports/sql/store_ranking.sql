WITH monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, source AS store_id,
           coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM order_record
    WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INTEGER AS rank,
           sum(revenue) OVER (PARTITION BY month) AS total
    FROM monthly
)
SELECT r.month, r.store_id, r.revenue, r.rank, if(r.total > 0, r.revenue / r.total, NULL) AS share,
       p.revenue AS previous_revenue, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.store_id = r.store_id AND p.month = r.month - INTERVAL 1 MONTH
