WITH weighted AS (
    SELECT o.*,
           (SELECT count(*) FROM member_info m
            WHERE m.is_member AND m.member_id IS NOT DISTINCT FROM o.member_id
              AND m.city IS NOT NULL AND m.region IS NOT NULL) AS homes,
           (SELECT count(gender) FROM member_info m
            WHERE m.is_member AND m.member_id = o.member_id) AS profiles
    FROM order_record o
    WHERE date IS NOT NULL
), days AS (
    SELECT date, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS total_revenue,
           sum(revenue) FILTER (
               website_name IS NOT NULL AND is_member IS NOT NULL
           ) AS revenue_overview,
           sum(revenue) FILTER (website_name = '0' AND source IS NOT NULL) AS store_revenue,
           sum(revenue) FILTER (
               if(website_name = '0', is_member IS NOT NULL, is_member AND source IS NOT NULL)
           ) AS source_revenue,
           sum(revenue) FILTER (
               is_member AND website_name IS NOT NULL
               AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           ) AS hourly_revenue,
           sum(revenue) FILTER (
               is_member AND city IS NOT NULL AND region IS NOT NULL
           ) AS region_shipping,
           sum(revenue * homes) FILTER (is_member) AS region_member,
           sum(revenue * profiles) FILTER (is_member) AS member_revenue_info
    FROM weighted
    GROUP BY date
)
SELECT date, metric, total_revenue, coalesce(shown, 0)::DECIMAL(28, 2) AS shown_revenue,
       (total_revenue - shown_revenue)::DECIMAL(28, 2) AS gap
FROM days UNPIVOT INCLUDE NULLS (shown FOR metric IN (COLUMNS(* EXCLUDE (date, total_revenue))))
