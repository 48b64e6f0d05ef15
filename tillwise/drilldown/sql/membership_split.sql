WITH totals AS (
    SELECT date, website_name, is_member, sum(revenue) AS revenue, count(order_id) AS orders
    FROM order_record
    WHERE date IS NOT NULL AND website_name IS NOT NULL
    GROUP BY ALL
)
SELECT date, website_name,
       coalesce(m.revenue, 0)::DECIMAL(28, 2) AS member_revenue,
       coalesce(m.orders, 0) AS member_orders,
       coalesce(n.revenue, 0)::DECIMAL(28, 2) AS not_member_revenue,
       coalesce(n.orders, 0) AS not_member_orders
FROM (FROM totals WHERE is_member) m
FULL JOIN (FROM totals WHERE NOT is_member) n USING (date, website_name)
