-- Per-column profile of the event log: type, NULL count and share, distinct count, numeric statistics.
WITH n AS (SELECT count(*) AS n FROM ecommerce_events),
cols AS (
    SELECT 'event_time' AS column_name, 'timestamp' AS dtype, count(*) FILTER (WHERE event_time IS NULL) AS n_null,
           count(DISTINCT event_time) AS n_unique, NULL::DOUBLE AS min, NULL::DOUBLE AS max, NULL::DOUBLE AS mean
    FROM ecommerce_events
    UNION ALL SELECT 'event_type', 'string', count(*) FILTER (WHERE event_type IS NULL), count(DISTINCT event_type),
           NULL, NULL, NULL FROM ecommerce_events
    UNION ALL SELECT 'product_id', 'bigint', count(*) FILTER (WHERE product_id IS NULL), count(DISTINCT product_id),
           min(product_id), max(product_id), round_even(avg(product_id), 2) FROM ecommerce_events
    UNION ALL SELECT 'category_id', 'bigint', count(*) FILTER (WHERE category_id IS NULL), count(DISTINCT category_id),
           min(category_id), max(category_id), round_even(avg(category_id), 2) FROM ecommerce_events
    UNION ALL SELECT 'category_code', 'string', count(*) FILTER (WHERE category_code IS NULL),
           count(DISTINCT category_code), NULL, NULL, NULL FROM ecommerce_events
    UNION ALL SELECT 'brand', 'string', count(*) FILTER (WHERE brand IS NULL), count(DISTINCT brand), NULL, NULL, NULL
           FROM ecommerce_events
    UNION ALL SELECT 'price', 'double', count(*) FILTER (WHERE price IS NULL), count(DISTINCT price), min(price),
           max(price), round_even(avg(price), 2) FROM ecommerce_events
    UNION ALL SELECT 'user_id', 'bigint', count(*) FILTER (WHERE user_id IS NULL), count(DISTINCT user_id),
           min(user_id), max(user_id), round_even(avg(user_id), 2) FROM ecommerce_events
    UNION ALL SELECT 'user_session', 'string', count(*) FILTER (WHERE user_session IS NULL),
           count(DISTINCT user_session), NULL, NULL, NULL FROM ecommerce_events
)
SELECT 'ecommerce_events' AS table_name, CAST(n.n AS BIGINT) AS n_rows, column_name, dtype,
       CAST(n_null AS BIGINT) AS n_null,
       CASE WHEN n.n > 0 THEN round_even(100.0 * n_null / n.n, 2) ELSE 0.0 END AS pct_null,
       CAST(n_unique AS BIGINT) AS n_unique, CAST(min AS DOUBLE) AS min, CAST(max AS DOUBLE) AS max,
       CAST(mean AS DOUBLE) AS mean
FROM cols, n
