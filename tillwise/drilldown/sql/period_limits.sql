SELECT DISTINCT date, (date - INTERVAL 1 YEAR)::DATE AS before_year,
       date - 90 AS before_current, date - 180 AS before_previous
FROM purchase_record
WHERE product_id IS NOT NULL AND date IS NOT NULL
