-- Latest grant or revocation per user and normalised consent type at the cut-off.
SELECT user_id, lower(trim(consent_type)) AS consent_type,
       arg_max(granted, (ts, consent_id)) AS granted, max(ts) AS decided_at,
       arg_max(consent_id, (ts, consent_id)) AS consent_id
FROM consent_log WHERE ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY user_id, lower(trim(consent_type))
