-- Count, mean and median of viewed prices per right-closed minority tier.
WITH tiered AS (
    SELECT e.price,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 'low(<30%)'
                WHEN l.pct_minority > 0.30 AND l.pct_minority <= 0.60 THEN 'mid(30-60%)'
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 'high(>60%)' END AS tier,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 0
                WHEN l.pct_minority > 0.30 AND l.pct_minority <= 0.60 THEN 1
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 2 END AS tier_order
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view'
)
SELECT tier, CAST(tier_order AS INTEGER) AS tier_order, CAST(count(price) AS BIGINT) AS n_prices,
       round_even(avg(price), 2) AS mean_price, round_even(quantile_cont(price, 0.5), 2) AS median_price
FROM tiered WHERE tier IS NOT NULL GROUP BY tier, tier_order
