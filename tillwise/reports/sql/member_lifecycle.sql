WITH histories AS (
    SELECT list(DISTINCT date_trunc('month', date)::DATE) AS active_in
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
    GROUP BY member_id
), member_months AS (
    SELECT active_in, unnest(generate_series(
        list_min(active_in), max(list_max(active_in)) OVER (), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM histories
), states AS (
    SELECT month, month IN active_in AS is_active, month = list_min(active_in) AS is_first,
           (month - INTERVAL 1 MONTH)::DATE IN active_in AS was_active
    FROM member_months
)
SELECT month, count(*) FILTER (is_active) AS active, count(*) FILTER (is_first) AS first_time,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states
GROUP BY month
