WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, order_id, website_name) AS position
    FROM order_record
    WHERE is_member
)
SELECT date, website_name, member_id,
       CASE WHEN member_id IS NOT NULL
            THEN date - lag(date) OVER (PARTITION BY member_id ORDER BY position)
       END::INTEGER AS interval_all,
       CASE WHEN member_id IS NOT NULL AND website_name IS NOT NULL
            THEN date - lag(date) OVER (PARTITION BY member_id, website_name ORDER BY position)
       END::INTEGER AS "interval"
FROM numbered
ORDER BY date NULLS LAST, member_id NULLS LAST
