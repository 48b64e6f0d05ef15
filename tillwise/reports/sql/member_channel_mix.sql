WITH traced AS (
    SELECT *, year(date)::INTEGER AS year, if(website_name = '0', 'store', 'online') AS channel
    FROM order_record
    WHERE is_member AND member_id IS NOT NULL AND date IS NOT NULL
), mixes AS (
    SELECT member_id, year, if(count(DISTINCT channel) = 2, 'both', min(channel)) AS mix
    FROM traced
    GROUP BY ALL
)
SELECT o.year, coalesce(p.mix, 'none') AS previous_mix, m.mix,
       count(DISTINCT o.member_id) AS members,
       coalesce(sum(revenue) FILTER (channel = 'store'), 0)::DECIMAL(28, 2) AS store_revenue,
       coalesce(sum(revenue) FILTER (channel = 'online'), 0)::DECIMAL(28, 2) AS online_revenue,
       count(order_id) AS orders
FROM traced o
JOIN mixes m ON m.member_id = o.member_id AND m.year = o.year
LEFT JOIN mixes p ON p.member_id = o.member_id AND p.year = o.year - 1
GROUP BY ALL
