WITH daily AS (
    SELECT website_name, date, sum(revenue) AS revenue
    FROM order_record
    WHERE date IS NOT NULL AND website_name IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT website_name, min(date) AS opened,
           unnest(generate_series(min(date), max(max(date)) OVER (), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY website_name
), totals AS (
    SELECT days.website_name, day,
           coalesce(sum(revenue) FILTER (date = day), 0) AS revenue,
           coalesce(sum(revenue) FILTER (date > day - 7), 0) AS revenue_7d,
           coalesce(sum(revenue) FILTER (date > day - 28), 0) AS revenue_28d,
           coalesce(sum(revenue) FILTER (date >= date_trunc('month', day)), 0) AS month_to_date,
           CASE WHEN day - 364 >= opened
                THEN coalesce(sum(revenue) FILTER (date = day - 364), 0) END AS revenue_year_ago
    FROM days LEFT JOIN daily
        ON daily.website_name = days.website_name AND date BETWEEN day - 364 AND day
    GROUP BY days.website_name, day, opened
)
SELECT website_name, day AS date, COLUMNS(* EXCLUDE (website_name, day))::DECIMAL(28, 2),
       if(revenue_year_ago > 0, (revenue - revenue_year_ago) / revenue_year_ago, NULL) AS growth
FROM totals
