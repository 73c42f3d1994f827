-- Duplicated values of the keys the warehouse declares unique, NULL key parts ignored.
WITH k AS (
    SELECT 'user_accounts.user_id' AS check_name, CAST(user_id AS VARCHAR) AS k FROM user_accounts WHERE user_id IS NOT NULL
    UNION ALL SELECT 'user_accounts.email', lower(trim(email)) FROM user_accounts WHERE email IS NOT NULL
    UNION ALL SELECT 'product_catalogue.product_id', CAST(product_id AS VARCHAR) FROM product_catalogue WHERE product_id IS NOT NULL
    UNION ALL SELECT 'product_catalogue.sku', sku FROM product_catalogue WHERE sku IS NOT NULL
    UNION ALL SELECT 'recommendations.rec_id', CAST(rec_id AS VARCHAR) FROM recommendations WHERE rec_id IS NOT NULL
    UNION ALL SELECT 'address_observations.user_id+address_observations.observed_at',
        CAST(user_id AS VARCHAR) || '|' || CAST(epoch_us(observed_at) AS VARCHAR) FROM address_observations
        WHERE user_id IS NOT NULL AND observed_at IS NOT NULL
    UNION ALL SELECT 'model_versions.version_string', version_string FROM model_versions WHERE version_string IS NOT NULL
    UNION ALL SELECT 'zip_reference.zip', zip FROM zip_reference WHERE zip IS NOT NULL
    UNION ALL SELECT 'consent_log.consent_id', CAST(consent_id AS VARCHAR) FROM consent_log WHERE consent_id IS NOT NULL
), names AS (
    SELECT * FROM (VALUES ('user_accounts.user_id'), ('user_accounts.email'), ('product_catalogue.product_id'),
        ('product_catalogue.sku'), ('recommendations.rec_id'), ('address_observations.user_id+address_observations.observed_at'),
        ('model_versions.version_string'), ('zip_reference.zip'), ('consent_log.consent_id')) AS t(check_name)
), d AS (SELECT check_name, k, count(*) AS n FROM k GROUP BY ALL HAVING count(*) > 1)
SELECT n.check_name, CAST(count(d.k) AS BIGINT) AS n_dup_keys, CAST(COALESCE(sum(d.n), 0) AS BIGINT) AS n_dup_rows
FROM names n LEFT JOIN d ON d.check_name = n.check_name GROUP BY n.check_name
