WITH members AS (
    SELECT member_id, (max(max(date)) OVER () - max(date))::INTEGER AS recency_days,
           count(order_id) AS orders, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue,
           count(*) OVER () AS n
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
    GROUP BY member_id
)
SELECT * EXCLUDE n,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER AS m_score
FROM members
