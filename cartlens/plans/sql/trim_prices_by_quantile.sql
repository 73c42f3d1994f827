-- Per tier: interpolated 99th percentile of viewed prices and the prices strictly between 0 and it.
WITH tiered AS (
    SELECT e.price,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 'low'
                WHEN l.pct_minority > 0.30 AND l.pct_minority <= 0.60 THEN 'mid'
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 'high' END AS tier
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view'
), q AS (
    SELECT tier, quantile_cont(price, 0.99) AS q99 FROM tiered WHERE tier IS NOT NULL GROUP BY tier
)
SELECT q.tier, q.q99,
       CAST(count(t.price) FILTER (WHERE t.price > 0 AND t.price < q.q99) AS BIGINT) AS n_kept,
       min(t.price) FILTER (WHERE t.price > 0 AND t.price < q.q99) AS min_kept,
       max(t.price) FILTER (WHERE t.price > 0 AND t.price < q.q99) AS max_kept
FROM q JOIN tiered t ON t.tier = q.tier
GROUP BY q.tier, q.q99
