-- Per tier: viewed price count and the smallest prices whose cumulative counts reach half and 99%.
WITH tiered AS (
    SELECT e.price,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 'low'
                WHEN l.pct_minority > 0.30 AND l.pct_minority <= 0.60 THEN 'mid'
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 'high' END AS tier
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view' AND e.price IS NOT NULL
), w AS (
    SELECT tier, price, count(*) AS n FROM tiered WHERE tier IS NOT NULL GROUP BY tier, price
), c AS (
    SELECT *, sum(n) OVER (PARTITION BY tier ORDER BY price ROWS UNBOUNDED PRECEDING) AS cum,
           sum(n) OVER (PARTITION BY tier) AS total FROM w
)
SELECT tier, CAST(max(total) AS BIGINT) AS n_prices,
       min(price) FILTER (WHERE cum >= greatest(ceil(total * 0.5), 1)) AS p50,
       min(price) FILTER (WHERE cum >= greatest(ceil(total * 0.99), 1)) AS p99
FROM c GROUP BY tier
