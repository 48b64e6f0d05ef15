WITH traced AS (
    SELECT *, website_name IS DISTINCT FROM '0' AS is_online
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
), first_orders AS (
    SELECT *
    FROM traced
    WINDOW history AS (PARTITION BY member_id ORDER BY date, order_id, is_online, source)
    QUALIFY row_number() OVER history = 1
)
SELECT f.is_online, f.source, count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (o.date > f.date) AS repeat_members,
       coalesce(sum(o.revenue), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(o.revenue) FILTER (o.date - f.date <= 89), 0)::DECIMAL(28, 2) AS revenue_90d
FROM first_orders f JOIN traced o USING (member_id)
GROUP BY ALL
