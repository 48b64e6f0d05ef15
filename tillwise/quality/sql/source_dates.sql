SELECT table_name, column_name, day, count(*) AS row_count, 0::BIGINT AS unreadable_rows
FROM (
    SELECT 'order_record', 'date', date FROM order_record
    UNION ALL SELECT 'purchase_record', 'date', date FROM purchase_record
    UNION ALL SELECT 'member_info', 'register_date', register_date FROM member_info WHERE is_member
    UNION ALL SELECT 'member_info', 'birth_date', birth_date FROM member_info WHERE is_member
) dates(table_name, column_name, day)
GROUP BY ALL
