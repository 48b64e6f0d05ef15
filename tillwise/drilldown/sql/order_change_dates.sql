SELECT change_id, date AS date_text,
       if(TRY_CAST(date AS DATE)::TEXT = date, TRY_CAST(date AS DATE), NULL) AS date
FROM order_change
