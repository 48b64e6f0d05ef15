WITH deciding AS (
    SELECT *
    FROM order_change
    WHERE order_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE loaded_at
FROM order_record ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, if(TRY_CAST(date AS DATE)::TEXT = date, TRY_CAST(date AS DATE), NULL),
       time, website_name, source, is_member, member_id, city, region, revenue
FROM deciding
WHERE op = 'upsert'
