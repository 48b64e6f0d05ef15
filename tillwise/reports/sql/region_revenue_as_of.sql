WITH traced AS (
    SELECT o.*, (
        SELECT c.change_id
        FROM member_change c
        WHERE c.member_id = o.member_id AND c.op IN ('upsert', 'delete')
          AND c.changed_at < o.date::TIMESTAMP
        ORDER BY c.changed_at DESC, c.change_id DESC
        LIMIT 1
    ) AS change_id
    FROM order_record o
    WHERE o.is_member AND o.member_id IS NOT NULL AND o.date IS NOT NULL
), placed AS (
    SELECT o.date, o.member_id, o.order_id, o.revenue, c.city, c.region
    FROM traced o JOIN (SELECT DISTINCT * FROM member_change) c USING (change_id)
    WHERE c.op = 'upsert' AND c.is_member
    UNION ALL
    SELECT o.date, o.member_id, o.order_id, o.revenue, m.city, m.region
    FROM traced o JOIN member_info m USING (member_id)
    WHERE o.change_id IS NULL AND m.is_member
)
SELECT date_trunc('month', date)::DATE AS month, city, region,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue, count(order_id) AS orders,
       count(DISTINCT member_id) AS members
FROM placed
WHERE city IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
