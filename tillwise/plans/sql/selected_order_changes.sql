SELECT change_id, order_id,
       if(TRY_CAST(date AS DATE)::TEXT = date, TRY_CAST(date AS DATE), NULL) AS date,
       source, revenue
FROM order_change
WHERE op = 'upsert' AND source <> 'it''s "new", really' AND revenue >= 0
