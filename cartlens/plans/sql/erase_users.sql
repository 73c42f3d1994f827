-- Rows removed per user-keyed table for users who asked to be forgotten by the cut-off.
WITH erased AS (
    SELECT DISTINCT user_id FROM user_accounts WHERE erasure_requested_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), removed_recs AS (SELECT DISTINCT rec_id FROM recommendations WHERE user_id IN (SELECT user_id FROM erased)),
counts AS (
    SELECT 'user_accounts' AS table_name, count(*) AS n_before,
           count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased)) AS n_removed FROM user_accounts
    UNION ALL SELECT 'ecommerce_events', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased))
        FROM ecommerce_events
    UNION ALL SELECT 'user_location', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased))
        FROM user_location
    UNION ALL SELECT 'address_observations', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased))
        FROM address_observations
    UNION ALL SELECT 'recommendations', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased))
        FROM recommendations
    UNION ALL SELECT 'consent_log', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM erased))
        FROM consent_log
    UNION ALL SELECT 'feature_snapshots', count(*), count(*) FILTER (WHERE rec_id IN (SELECT rec_id FROM removed_recs))
        FROM feature_snapshots
)
SELECT table_name, CAST(n_before AS BIGINT) AS n_before, CAST(n_removed AS BIGINT) AS n_removed,
       CAST(n_before - n_removed AS BIGINT) AS n_after
FROM counts
