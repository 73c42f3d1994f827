-- Prices of recommended products per model version and minority tier, and what was viewed and bought afterwards.
WITH recs AS (SELECT DISTINCT ON (rec_id) * FROM recommendations),
shown AS (
    SELECT r.model_version_id,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 'low(<30%)'
                WHEN l.pct_minority > 0.30 AND l.pct_minority <= 0.60 THEN 'mid(30-60%)'
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 'high(>60%)' END AS tier,
           (SELECT c.base_price FROM product_catalogue c WHERE c.product_id = r.product_id AND c.listed_at <= r.rec_timestamp
            ORDER BY c.listed_at DESC, c.base_price DESC LIMIT 1) AS price,
           EXISTS (SELECT 1 FROM ecommerce_events e WHERE e.user_id = r.user_id AND e.product_id = r.product_id
                   AND e.event_type = 'view' AND e.event_time > r.rec_timestamp) AS viewed,
           EXISTS (SELECT 1 FROM ecommerce_events e WHERE e.user_id = r.user_id AND e.product_id = r.product_id
                   AND e.event_type = 'purchase' AND e.event_time > r.rec_timestamp) AS bought
    FROM recs r JOIN user_location l ON l.user_id = r.user_id
),
found AS (
    SELECT model_version_id, tier, count(*) AS n_recs, avg(price) AS mean_price,
           count(*) FILTER (viewed) AS n_viewed, count(*) FILTER (bought) AS n_bought
    FROM shown WHERE tier IS NOT NULL GROUP BY model_version_id, tier
)
SELECT f.model_version_id, f.tier, f.n_recs, f.mean_price, f.mean_price / nullif(l.mean_price, 0) AS price_vs_low,
       f.n_viewed, f.n_bought
FROM found f LEFT JOIN found l ON l.model_version_id = f.model_version_id AND l.tier = 'low(<30%)'
