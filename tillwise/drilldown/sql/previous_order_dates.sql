WITH followed AS (
    SELECT *, row_number() OVER history AS position, lag(date) OVER history AS previous_date
    FROM order_record
    WHERE is_member
    WINDOW history AS (PARTITION BY member_id ORDER BY date, order_id, website_name)
)
SELECT member_id, date, website_name, count(*) AS order_rows,
       first(previous_date ORDER BY position)
           FILTER (member_id IS NOT NULL AND date IS NOT NULL) AS previous_date
FROM followed
GROUP BY ALL
