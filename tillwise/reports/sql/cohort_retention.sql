WITH cohorts AS (
    SELECT member_id, date_trunc('month', min(register_date))::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM member_info
    WHERE is_member AND member_id IS NOT NULL AND register_date IS NOT NULL
    GROUP BY member_id
), months AS (
    SELECT cohort, date_diff('month', cohort, date)::INTEGER AS months_since, cohort_size,
           count(DISTINCT member_id) AS active_members,
           coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM order_record JOIN cohorts USING (member_id)
    WHERE is_member AND date >= cohort
    GROUP BY ALL
)
SELECT * EXCLUDE revenue, active_members / cohort_size AS retention, revenue,
       (sum(revenue) OVER so_far)::DECIMAL(28, 2) AS cumulative_revenue
FROM months
WINDOW so_far AS (PARTITION BY cohort ORDER BY months_since)
