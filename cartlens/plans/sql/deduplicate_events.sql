-- One row per idempotency hash; the survivor is first by user, price, session, category and brand.
WITH h AS (
    SELECT *, sha256(concat_ws(chr(31),
            COALESCE(CAST(epoch_us(event_time) AS VARCHAR), '\N'),
            COALESCE(lower(trim(user_session)), '\N'),
            COALESCE(CAST(product_id AS VARCHAR), '\N'),
            COALESCE(event_type, '\N'))) AS event_hash
    FROM ecommerce_events
), r AS (
    SELECT *, row_number() OVER (PARTITION BY event_hash ORDER BY user_id ASC NULLS FIRST,
        price ASC NULLS FIRST, user_session ASC NULLS FIRST, category_id ASC NULLS FIRST,
        category_code ASC NULLS FIRST, brand ASC NULLS FIRST) AS rn
    FROM h
)
SELECT event_hash, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM r WHERE rn = 1
