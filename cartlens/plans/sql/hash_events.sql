-- Every event row with the SHA-256 idempotency hash of time, normalised session, product and type.
SELECT *, sha256(concat_ws(chr(31),
        COALESCE(CAST(epoch_us(event_time) AS VARCHAR), '\N'),
        COALESCE(lower(trim(user_session)), '\N'),
        COALESCE(CAST(product_id AS VARCHAR), '\N'),
        COALESCE(event_type, '\N'))) AS event_hash
FROM ecommerce_events
