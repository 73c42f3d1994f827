-- Events whose user's latest personalised-recommendation record at event time is a grant.
WITH c AS (
    SELECT user_id, ts, consent_id, granted FROM consent_log
    WHERE lower(trim(consent_type)) = 'personalised_recs' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT e.* FROM ecommerce_events e
WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL
  AND (SELECT arg_max(c.granted, (c.ts, c.consent_id)) FROM c
       WHERE c.user_id = e.user_id AND c.ts <= e.event_time) IS TRUE
