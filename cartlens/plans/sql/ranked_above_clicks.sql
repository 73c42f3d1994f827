-- Products that stood above each clicked recommendation of a session when it was clicked.
WITH recs AS (
    SELECT DISTINCT ON (rec_id) * REPLACE (lower(trim(session_uuid)) AS session_uuid) FROM recommendations WHERE rank BETWEEN 1 AND 200
),
clicked AS (
    SELECT r.rec_id, r.model_version_id, r.user_id, r.session_uuid, r.product_id, r.rank, min(e.event_time) AS clicked_at
    FROM recs r JOIN ecommerce_events e ON e.user_id = r.user_id AND lower(trim(e.user_session)) = r.session_uuid
        AND e.product_id = r.product_id AND e.event_type = 'view' AND e.event_time >= r.rec_timestamp
    GROUP BY ALL
)
SELECT c.*, COALESCE((SELECT list(o.product_id ORDER BY o.rank, o.rec_id) FROM recs o
                      WHERE o.user_id = c.user_id AND o.session_uuid = c.session_uuid AND o.rank < c.rank
                        AND o.product_id <> c.product_id AND o.rec_timestamp <= c.clicked_at), []) AS above
FROM clicked c
