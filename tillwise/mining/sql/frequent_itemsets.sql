WITH RECURSIVE contents AS (
    SELECT DISTINCT (date, website_name IS DISTINCT FROM '0', order_id) AS basket, category_id
    FROM purchase_record JOIN product_info USING (product_id)
    WHERE date IS NOT NULL AND order_id IS NOT NULL AND category_id IS NOT NULL
), population AS (
    SELECT count(DISTINCT basket) AS n FROM contents
), found AS (
    SELECT basket, [category_id] AS members FROM contents
    UNION ALL
    SELECT basket, list_append(members, category_id)
    FROM found JOIN contents USING (basket)
    WHERE category_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category_id) * 1000
        >= greatest(5000, (SELECT n FROM population))
)
SELECT members::TEXT AS categories, len(members)::INTEGER AS size, count(*) AS baskets,
       count(*) / (SELECT n FROM population) AS support
FROM found
WHERE len(members) > 1
GROUP BY members
