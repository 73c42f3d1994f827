-- User master from events, overlay and accounts; a shared e-mail hash stays with the earliest account.
WITH
obs AS (
    SELECT user_id, observed_at, lpad(trim(zip), 5, '0') AS zip5, obs_id FROM address_observations
    WHERE regexp_full_match(trim(zip), '[0-9]{1,5}') AND user_id IS NOT NULL AND observed_at IS NOT NULL
), latest AS (
    SELECT user_id, observed_at, arg_max(zip5, obs_id) AS zip5 FROM obs GROUP BY user_id, observed_at
), current_zip AS (
    SELECT user_id, arg_max(zip5, observed_at) AS zip5 FROM latest GROUP BY user_id
)
, ids AS (
    SELECT user_id FROM ecommerce_events WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM user_location WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM user_accounts WHERE user_id IS NOT NULL
), acc AS (
    SELECT *, sha256(lower(trim(email))) AS h FROM user_accounts WHERE user_id IS NOT NULL
), owner AS (
    SELECT h, arg_min(user_id, (created_at, user_id)) AS owner FROM acc WHERE h IS NOT NULL GROUP BY h
)
SELECT i.user_id, a.user_id IS NOT NULL AS has_account,
       CASE WHEN o.owner = a.user_id THEN a.h END AS email_hash, a.signup_date, c.zip5 AS current_zip
FROM ids i LEFT JOIN acc a ON a.user_id = i.user_id LEFT JOIN owner o ON o.h = a.h
LEFT JOIN current_zip c ON c.user_id = i.user_id
