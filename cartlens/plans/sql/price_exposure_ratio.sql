-- Mean viewed price of the share-above-0.5 cohort over the mean of the rest.
WITH v AS (
    SELECT e.price, COALESCE(l.pct_minority > 0.5, false) AS hi
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view' AND e.price IS NOT NULL
), m AS (
    SELECT avg(price) FILTER (WHERE hi) AS mean_a, avg(price) FILTER (WHERE NOT hi) AS mean_b FROM v
)
SELECT mean_a, mean_b, CASE WHEN mean_b <> 0 THEN mean_a / mean_b END AS ratio FROM m
