-- Share of purchased user-product pairs recommended before the first purchase, per split group.
WITH pairs AS (
    SELECT user_id, product_id, min(event_time) AS t FROM ecommerce_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, product_id
), flagged AS (
    SELECT p.user_id,
           EXISTS (SELECT 1 FROM recommendations r WHERE r.user_id = p.user_id AND r.product_id = p.product_id
                   AND r.rec_timestamp < p.t) AS rec
    FROM pairs p
), g AS (
    SELECT CASE WHEN COALESCE(l.pct_minority > 0.5, false) THEN 'minority>50' ELSE 'minority<=50' END AS group_name,
           CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(*) FILTER (WHERE rec) AS BIGINT) AS n_recommended
    FROM flagged f JOIN user_location l ON l.user_id = f.user_id
    GROUP BY 1
), t AS (SELECT *, CAST(n_recommended AS DOUBLE) / n_pairs AS tpr FROM g)
SELECT group_name, n_pairs, n_recommended, tpr,
       (SELECT CASE WHEN b.tpr <> 0 THEN a.tpr / b.tpr END
        FROM (SELECT 1) one LEFT JOIN t a ON a.group_name = 'minority>50'
        LEFT JOIN t b ON b.group_name = 'minority<=50') AS eo_ratio
FROM t
