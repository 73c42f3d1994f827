-- Type-2 address rows per user: runs of equal five-digit ZIP, numbered by user and start.
WITH obs AS (
    SELECT user_id, observed_at, lpad(trim(zip), 5, '0') AS zip5, obs_id FROM address_observations
    WHERE regexp_full_match(trim(zip), '[0-9]{1,5}') AND user_id IS NOT NULL AND observed_at IS NOT NULL
), latest AS (
    SELECT user_id, observed_at, arg_max(zip5, obs_id) AS zip5 FROM obs GROUP BY user_id, observed_at
), marked AS (
    SELECT *, lag(zip5) OVER (PARTITION BY user_id ORDER BY observed_at) AS prev FROM latest
), starts AS (
    SELECT user_id, zip5, observed_at AS valid_from FROM marked WHERE prev IS NULL OR prev <> zip5
), runs AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT CAST(row_number() OVER (ORDER BY user_id, valid_from) AS BIGINT) AS address_id, user_id, zip5,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
