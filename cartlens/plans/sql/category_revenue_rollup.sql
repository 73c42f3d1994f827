-- Purchase revenue by category levels 1-3 with subtotals and a grand total.
WITH b AS (
    SELECT string_split(category_code, '.')[1] AS l1, string_split(category_code, '.')[2] AS l2,
           CASE WHEN len(string_split(category_code, '.')) >= 3 THEN string_split(category_code, '.')[3] END AS l3,
           CAST(price AS DECIMAL(12,2)) AS p
    FROM ecommerce_events
    WHERE event_type = 'purchase' AND price > 0 AND regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+')
)
SELECT CAST(CASE grouping(l1, l2, l3) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER) AS level,
       l1, l2, l3, CAST(sum(p) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS n_purchases
FROM b GROUP BY ROLLUP (l1, l2, l3)
