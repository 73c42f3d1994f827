-- The event log with event times as 'yyyy-MM-dd HH:mm:ss UTC' text, fractions truncated.
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') || ' UTC' AS event_time, event_type, product_id,
       category_id, category_code, brand, price, user_id, user_session
FROM ecommerce_events
