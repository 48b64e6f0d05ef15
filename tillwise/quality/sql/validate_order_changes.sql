WITH parsed AS (
    SELECT change_id, order_id, op,
           if(TRY_CAST(date AS DATE)::TEXT = date, TRY_CAST(date AS DATE), NULL) AS date,
           if(regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), time[:2], NULL) AS hour
    FROM order_change
)
SELECT change_id, order_id, date, hour::INTEGER AS hour,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN op = 'delete' THEN 'accepted'
            WHEN op IS DISTINCT FROM 'upsert' THEN 'bad_op'
            WHEN date IS NULL THEN 'bad_date'
            WHEN hour IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS status,
       count(*) AS deliveries
FROM parsed
GROUP BY ALL
