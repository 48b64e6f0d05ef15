WITH purchases AS (
    SELECT product_id, member_id,
           date - lag(date) OVER (PARTITION BY product_id, member_id ORDER BY date) AS gap
    FROM purchase_record
    WHERE product_id IS NOT NULL AND member_id IS NOT NULL AND date IS NOT NULL
    GROUP BY product_id, member_id, date
)
SELECT product_id, count(DISTINCT member_id) AS buyers,
       count(DISTINCT member_id) FILTER (gap > 0) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, count(gap) AS gaps,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INTEGER AS median_gap_days
FROM purchases
GROUP BY product_id
