-- The remedied event log: accepted, one row per hash, first of its burst, with brand and category of the masters.
WITH
free AS (SELECT DISTINCT product_id FROM product_catalogue WHERE base_price = 0),
accepted AS (
    SELECT e.*, sha256(concat_ws(chr(31),
            COALESCE(CAST(epoch_us(e.event_time) AS VARCHAR), '\N'), COALESCE(lower(trim(e.user_session)), '\N'),
            COALESCE(CAST(e.product_id AS VARCHAR), '\N'), COALESCE(e.event_type, '\N'))) AS event_hash
    FROM ecommerce_events e LEFT JOIN free f ON f.product_id = e.product_id
    WHERE e.event_time IS NOT NULL AND e.user_id IS NOT NULL AND e.product_id IS NOT NULL AND e.price IS NOT NULL
      AND e.event_time <= TIMESTAMPTZ '2024-04-01 00:05:00+00' AND e.price >= 0
      AND regexp_full_match(lower(trim(e.user_session)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND e.event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
      AND NOT (e.price = 0 AND f.product_id IS NULL)
),
kept AS (
    SELECT DISTINCT ON (event_hash) * FROM accepted
    ORDER BY event_hash, user_id, price, user_session, category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST
), gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY user_id, product_id, event_type ORDER BY event_time, event_hash) AS gap
    FROM kept
), listed_brand AS (
    SELECT DISTINCT ON (product_id) product_id, brand FROM product_catalogue WHERE brand IS NOT NULL
    ORDER BY product_id, listed_at DESC, brand DESC
), seen_brand AS (
    SELECT DISTINCT ON (product_id) product_id, brand
    FROM (SELECT product_id, brand, count(*) AS n FROM ecommerce_events WHERE brand IS NOT NULL GROUP BY product_id, brand)
    ORDER BY product_id, n DESC, brand
), listing AS (
    SELECT DISTINCT ON (product_id) product_id, category_id, category_code FROM product_catalogue
    ORDER BY product_id, listed_at DESC NULLS LAST, category_id DESC NULLS LAST, category_code DESC NULLS LAST
), usual_code AS (
    SELECT DISTINCT ON (category_id) category_id, category_code
    FROM (SELECT category_id, category_code, count(*) AS n FROM product_catalogue WHERE category_code IS NOT NULL GROUP BY ALL)
    ORDER BY category_id, n DESC, category_code
), clean AS (
    SELECT g.event_hash, g.event_time, g.event_type, g.product_id,
           CASE WHEN p.product_id IS NULL THEN g.category_id ELSE p.category_id END AS category_id, p.category_code,
           COALESCE(b.brand, s.brand) AS brand, g.price, g.user_id, lower(trim(g.user_session)) AS user_session
    FROM gaps g LEFT JOIN listing p ON p.product_id = g.product_id LEFT JOIN listed_brand b ON b.product_id = g.product_id
    LEFT JOIN seen_brand s ON s.product_id = g.product_id
    WHERE g.gap IS NULL OR g.gap >= 2000000
), remedied AS (
    SELECT c.event_hash, c.event_time, c.event_type, c.product_id, c.category_id,
           COALESCE(c.category_code, u.category_code, 'unmapped') AS category_code, c.brand, c.price, c.user_id, c.user_session,
           EXISTS (SELECT 1 FROM user_location l WHERE l.user_id = c.user_id) AS has_location
    FROM clean c LEFT JOIN usual_code u ON u.category_id = c.category_id
)
SELECT * FROM remedied
