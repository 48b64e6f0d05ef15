SELECT order_id, time,
       CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN hour(time::TIME)::INTEGER END AS hour
FROM order_record
