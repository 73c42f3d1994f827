-- The landed event log under its declared types with zero-length strings read as NULL.
SELECT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id,
       NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id,
       NULLIF(user_session, '') AS user_session
FROM ecommerce_events
