-- Offending rows of each row-level rule, keyed by the SHA-256 of all nine columns as text.
WITH keyed AS (
    SELECT *, sha256(concat_ws(chr(31),
        COALESCE(CAST(epoch_us(event_time) AS VARCHAR), '\N'), COALESCE(event_type, '\N'),
        COALESCE(CAST(product_id AS VARCHAR), '\N'), COALESCE(CAST(category_id AS VARCHAR), '\N'),
        COALESCE(category_code, '\N'), COALESCE(brand, '\N'), COALESCE(CAST(price AS VARCHAR), '\N'),
        COALESCE(CAST(user_id AS VARCHAR), '\N'), COALESCE(user_session, '\N'))) AS row_pk
    FROM ecommerce_events
), hits AS (
    SELECT 'null_code' AS rule_name, row_pk FROM keyed WHERE category_code IS NULL
    UNION ALL SELECT 'null_brand', row_pk FROM keyed WHERE brand IS NULL
    UNION ALL SELECT 'empty_session', row_pk FROM keyed WHERE COALESCE(length(user_session), 0) = 0
    UNION ALL SELECT 'unknown_type', row_pk FROM keyed
        WHERE NOT COALESCE(event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'), false)
    UNION ALL SELECT 'negative_price', row_pk FROM keyed WHERE price < 0
    UNION ALL SELECT 'zero_price', row_pk FROM keyed WHERE price = 0
    UNION ALL SELECT 'future_time', row_pk FROM keyed WHERE event_time > TIMESTAMPTZ '2024-04-01 00:00:00+00'
    UNION ALL SELECT 'bad_code', row_pk FROM keyed
        WHERE category_code IS NOT NULL AND NOT regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+')
)
SELECT rule_name, row_pk, CAST(count(*) AS BIGINT) AS n_rows FROM hits GROUP BY ALL
