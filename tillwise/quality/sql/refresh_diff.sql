WITH deciding AS (
    SELECT *
    FROM order_change
    WHERE order_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), sides AS (
    SELECT 'old' AS side, date, website_name, source, revenue FROM order_record
    UNION ALL
    SELECT 'new', date, website_name, source, revenue
    FROM order_record ANTI JOIN deciding USING (order_id)
    UNION ALL
    SELECT 'new', TRY_CAST(date AS DATE), website_name, source, revenue
    FROM deciding
    WHERE op = 'upsert' AND TRY_CAST(date AS DATE)::TEXT = date
), figures AS (
    SELECT date, source AS store_id,
           (sum(coalesce(revenue, 0)) FILTER (side = 'old'))::DECIMAL(28, 2) AS old_revenue,
           (sum(coalesce(revenue, 0)) FILTER (side = 'new'))::DECIMAL(28, 2) AS new_revenue
    FROM sides
    WHERE website_name = '0' AND date IS NOT NULL AND source IS NOT NULL
    GROUP BY ALL
)
SELECT date, store_id,
       CASE WHEN old_revenue IS NULL THEN 'added'
            WHEN new_revenue IS NULL THEN 'removed' ELSE 'changed' END AS status,
       old_revenue, new_revenue,
       (coalesce(new_revenue, 0) - coalesce(old_revenue, 0))::DECIMAL(28, 2) AS difference
FROM figures
WHERE old_revenue IS DISTINCT FROM new_revenue
