-- Rows of the raw feeds that would break the warehouse's CHECK constraints; NULLs pass.
WITH c AS (
    SELECT 'zip_format' AS check_name, 'user_location' AS table_name, 'zip' AS column_name,
           regexp_full_match(zip, '[0-9]{5}') AS ok FROM user_location WHERE zip IS NOT NULL
    UNION ALL SELECT 'zip_format', 'address_observations', 'zip', regexp_full_match(zip, '[0-9]{5}')
        FROM address_observations WHERE zip IS NOT NULL
    UNION ALL SELECT 'category_level', 'ecommerce_events', 'category_code',
        len(string_split(category_code, '.')) BETWEEN 1 AND 5 FROM ecommerce_events WHERE category_code IS NOT NULL
    UNION ALL SELECT 'event_type', 'ecommerce_events', 'event_type',
        event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') FROM ecommerce_events WHERE event_type IS NOT NULL
    UNION ALL SELECT 'email_format', 'user_accounts', 'email',
        regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') FROM user_accounts
        WHERE email IS NOT NULL
    UNION ALL SELECT 'price_nonneg', 'ecommerce_events', 'price', price >= 0 FROM ecommerce_events WHERE price IS NOT NULL
    UNION ALL SELECT 'price_nonneg', 'product_catalogue', 'base_price', base_price >= 0 FROM product_catalogue
        WHERE base_price IS NOT NULL
    UNION ALL SELECT 'event_not_future', 'ecommerce_events', 'event_time',
        event_time <= TIMESTAMPTZ '2024-04-01 00:05:00+00' FROM ecommerce_events WHERE event_time IS NOT NULL
    UNION ALL SELECT 'rank_range', 'recommendations', 'rank', rank BETWEEN 1 AND 200 FROM recommendations
        WHERE rank IS NOT NULL
    UNION ALL SELECT 'rec_not_future', 'recommendations', 'rec_timestamp',
        rec_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00' FROM recommendations WHERE rec_timestamp IS NOT NULL
    UNION ALL SELECT 'no_geo_feature', 'feature_snapshots', 'feature_name',
        feature_name NOT IN ('zip', 'zip5', 'zip_code', 'city', 'state', 'lat', 'lng', 'longitude', 'latitude',
                             'region_id', 'neighborhood') FROM feature_snapshots WHERE feature_name IS NOT NULL
)
SELECT check_name, table_name, column_name, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_failed
FROM c GROUP BY ALL
