-- Disparate impact of unrounded purchase-per-view rates, share above 0.5 against the rest.
WITH joined AS (
    SELECT e.event_type, COALESCE(l.pct_minority > 0.5, false) AS hi
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
), agg AS (
    SELECT CAST(count(*) FILTER (WHERE hi AND event_type = 'view') AS BIGINT) AS high_views,
           CAST(count(*) FILTER (WHERE hi AND event_type = 'purchase') AS BIGINT) AS high_purchases,
           CAST(count(*) FILTER (WHERE NOT hi AND event_type = 'view') AS BIGINT) AS low_views,
           CAST(count(*) FILTER (WHERE NOT hi AND event_type = 'purchase') AS BIGINT) AS low_purchases
    FROM joined
), r AS (
    SELECT *,
           CASE WHEN high_views > 0 THEN CAST(high_purchases AS DOUBLE) / high_views ELSE 0.0 END AS high_rate,
           CASE WHEN low_views > 0 THEN CAST(low_purchases AS DOUBLE) / low_views ELSE 0.0 END AS low_rate
    FROM agg
), d AS (
    SELECT *, CASE WHEN low_rate <> 0 THEN high_rate / low_rate END AS di FROM r
)
SELECT high_views, high_purchases, low_views, low_purchases, high_rate, low_rate, di,
       (1 - di) * 100 AS gap_pct, di >= 0.80 AS passed
FROM d
