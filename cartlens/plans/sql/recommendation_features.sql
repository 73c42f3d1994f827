-- Each distinct recommendation with its model version and its features as a name-to-value map.
WITH recs AS (SELECT DISTINCT * FROM recommendations),
per AS (
    SELECT rec_id, feature_name, arg_max_null(feature_value, snapshot_id) AS feature_value FROM feature_snapshots
    WHERE rec_id IS NOT NULL AND feature_name IS NOT NULL GROUP BY rec_id, feature_name
), maps AS (
    SELECT rec_id, map_from_entries(list((feature_name, feature_value) ORDER BY feature_name)) AS features
    FROM per GROUP BY rec_id
)
SELECT r.rec_id, r.user_id, r.product_id, r.model_version_id, v.version_string, r.rec_timestamp, r.rank, r.score,
       COALESCE(m.features, MAP {}) AS features, CAST(cardinality(COALESCE(m.features, MAP {})) AS INTEGER) AS n_features
FROM recs r LEFT JOIN maps m ON m.rec_id = r.rec_id LEFT JOIN model_versions v ON v.model_version_id = r.model_version_id
