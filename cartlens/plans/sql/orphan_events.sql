-- Event rows whose user is NULL or has no overlay row.
SELECT e.* FROM ecommerce_events e
WHERE e.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_location l WHERE l.user_id = e.user_id)
