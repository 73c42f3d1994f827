-- References of the raw feeds that point at nothing; NULL references are not checked.
WITH refs AS (
    SELECT 'ecommerce_events.user_id->user_accounts.user_id' AS reference, CAST(user_id AS VARCHAR) AS v,
           CAST(user_id AS VARCHAR) IN (SELECT CAST(user_id AS VARCHAR) FROM user_accounts) AS ok
        FROM ecommerce_events WHERE user_id IS NOT NULL
    UNION ALL SELECT 'ecommerce_events.product_id->product_catalogue.product_id', NULL,
           product_id IN (SELECT product_id FROM product_catalogue) FROM ecommerce_events WHERE product_id IS NOT NULL
    UNION ALL SELECT 'recommendations.user_id->user_accounts.user_id', NULL,
           user_id IN (SELECT user_id FROM user_accounts) FROM recommendations WHERE user_id IS NOT NULL
    UNION ALL SELECT 'recommendations.product_id->product_catalogue.product_id', NULL,
           product_id IN (SELECT product_id FROM product_catalogue) FROM recommendations WHERE product_id IS NOT NULL
    UNION ALL SELECT 'recommendations.model_version_id->model_versions.model_version_id', NULL,
           model_version_id IN (SELECT model_version_id FROM model_versions) FROM recommendations
           WHERE model_version_id IS NOT NULL
    UNION ALL SELECT 'recommendations.session_uuid->ecommerce_events.user_session', NULL,
           session_uuid IN (SELECT user_session FROM ecommerce_events WHERE user_session IS NOT NULL)
           FROM recommendations WHERE session_uuid IS NOT NULL
    UNION ALL SELECT 'feature_snapshots.rec_id->recommendations.rec_id', NULL,
           rec_id IN (SELECT rec_id FROM recommendations WHERE rec_id IS NOT NULL) FROM feature_snapshots
           WHERE rec_id IS NOT NULL
    UNION ALL SELECT 'address_observations.user_id->user_accounts.user_id', NULL,
           user_id IN (SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL) FROM address_observations
           WHERE user_id IS NOT NULL
    UNION ALL SELECT 'address_observations.zip->zip_reference.zip', NULL,
           zip IN (SELECT zip FROM zip_reference WHERE zip IS NOT NULL) FROM address_observations WHERE zip IS NOT NULL
    UNION ALL SELECT 'user_location.zip->zip_reference.zip', NULL,
           zip IN (SELECT zip FROM zip_reference WHERE zip IS NOT NULL) FROM user_location WHERE zip IS NOT NULL
)
SELECT reference, CAST(count(*) AS BIGINT) AS n_checked, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_orphans
FROM refs GROUP BY reference
