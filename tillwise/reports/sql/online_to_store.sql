WITH traced AS (
    SELECT * FROM order_record WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
), credited AS (
    SELECT s.* REPLACE ((
        SELECT o.source
        FROM traced o
        WHERE o.member_id = s.member_id AND o.website_name IS DISTINCT FROM '0'
          AND o.source IS NOT NULL AND s.date - o.date BETWEEN 1 AND 7
        ORDER BY o.date DESC, o.order_id DESC NULLS LAST, o.source DESC
        LIMIT 1
    ) AS source)
    FROM traced s
    WHERE s.website_name = '0'
)
SELECT date_trunc('month', date)::DATE AS month, source,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       count(DISTINCT member_id) AS members
FROM credited
GROUP BY ALL
