-- Per fact column fed by the event log: NULL sources and non-NULL values that do not convert.
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, CAST(n_invalid AS BIGINT) AS n_invalid FROM (VALUES
    ('event_time', (SELECT count(*) FROM ecommerce_events WHERE event_time IS NULL), 0),
    ('event_type_code', (SELECT count(*) FROM ecommerce_events WHERE event_type IS NULL),
     (SELECT count(*) FROM ecommerce_events WHERE event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'))),
    ('user_id', (SELECT count(*) FROM ecommerce_events WHERE user_id IS NULL), 0),
    ('session_uuid', (SELECT count(*) FROM ecommerce_events WHERE user_session IS NULL),
     (SELECT count(*) FROM ecommerce_events WHERE NOT regexp_full_match(user_session,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))),
    ('product_id', (SELECT count(*) FROM ecommerce_events WHERE product_id IS NULL), 0),
    ('price_at_event', (SELECT count(*) FROM ecommerce_events WHERE price IS NULL),
     (SELECT count(*) FROM ecommerce_events WHERE NOT (abs(price) < 1e10 AND round(price, 2) = price)))
) AS t(column_name, n_missing, n_invalid)
