-- Blocked geographic features used per model version, counted once per recommendation copy.
WITH recs AS (SELECT DISTINCT rec_id, model_version_id FROM recommendations)
SELECT r.model_version_id, s.feature_name, CAST(count(*) AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT s.rec_id) AS BIGINT) AS n_recs
FROM feature_snapshots s JOIN recs r ON r.rec_id = s.rec_id
WHERE s.feature_name IN ('zip', 'zip5', 'zip_code', 'city', 'state', 'lat', 'lng', 'longitude', 'latitude',
                         'region_id', 'neighborhood')
GROUP BY r.model_version_id, s.feature_name
