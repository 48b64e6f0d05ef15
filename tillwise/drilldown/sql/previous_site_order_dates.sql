SELECT member_id, date, website_name, count(*) AS order_rows,
       CASE WHEN member_id IS NOT NULL AND date IS NOT NULL AND website_name IS NOT NULL
            THEN lag(date) OVER (PARTITION BY member_id, website_name ORDER BY date)
       END AS previous_site_date
FROM order_record
WHERE is_member
GROUP BY member_id, date, website_name
