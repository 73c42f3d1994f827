-- Status, reasons and feature counts of each recommendation that the warehouse loads or refuses.
WITH users AS (SELECT user_id FROM ecommerce_events UNION SELECT user_id FROM user_location UNION SELECT user_id FROM user_accounts),
sessions AS (
    SELECT DISTINCT lower(trim(user_session)) AS session_uuid FROM ecommerce_events
    WHERE user_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-04-01 00:05:00+00'
      AND regexp_full_match(lower(trim(user_session)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
recs AS (
    SELECT DISTINCT ON (rec_id) * FROM recommendations
),
judged AS (
    SELECT rec_id, list_filter([
        CASE WHEN rank BETWEEN 1 AND 200 THEN NULL ELSE 'bad_rank' END,
        CASE WHEN rec_timestamp > TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'future_time' END,
        CASE WHEN model_version_id NOT IN (SELECT model_version_id FROM model_versions) THEN 'unknown_model' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM ecommerce_events e WHERE e.product_id = r.product_id) THEN 'unknown_product' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_uuid = lower(trim(r.session_uuid))) THEN 'unknown_session' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM recs r
),
features AS (
    SELECT f.rec_id, COALESCE(len(j.reasons) = 0, false) AND f.feature_name NOT IN ('zip', 'zip5', 'zip_code', 'city', 'state', 'lat',
               'lng', 'longitude', 'latitude', 'region_id', 'neighborhood') AS loaded
    FROM feature_snapshots f LEFT JOIN judged j ON j.rec_id = f.rec_id
),
counts AS (SELECT rec_id, count(*) FILTER (loaded) AS n_loaded, count(*) FILTER (NOT loaded) AS n_refused FROM features GROUP BY rec_id)
SELECT COALESCE(j.rec_id, c.rec_id) AS rec_id, CASE WHEN len(j.reasons) = 0 THEN 'loaded' ELSE 'refused' END AS status,
       COALESCE(j.reasons, ['no_recommendation']) AS reasons, COALESCE(c.n_loaded, 0) AS n_features_loaded,
       COALESCE(c.n_refused, 0) AS n_features_refused
FROM judged j FULL JOIN counts c ON c.rec_id = j.rec_id
