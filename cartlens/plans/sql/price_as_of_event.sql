-- Each fact event with the history price in force at its time, mismatch and on-sale flags.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_hash ORDER BY user_id, price) AS rn FROM accepted
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY event_time, event_hash) AS BIGINT) AS event_id, event_hash, event_time,
           event_type AS event_type_code, user_id, lower(trim(user_session)) AS session_uuid, product_id,
           CAST(price AS DECIMAL(12,2)) AS price_at_event
    FROM ranked WHERE rn = 1
)
, obs AS (
    SELECT product_id, event_time, max(price) AS price FROM ecommerce_events
    WHERE product_id IS NOT NULL AND price >= 0 AND event_time IS NOT NULL
      AND event_time <= TIMESTAMPTZ '2024-04-01 00:05:00+00'
    GROUP BY product_id, event_time
), marked AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS prev FROM obs
), starts AS (
    SELECT product_id, price, event_time AS valid_from FROM marked WHERE prev IS NULL OR prev <> price
), runs AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM starts
), hist AS (
    SELECT r.product_id, CAST(r.price AS DECIMAL(12,2)) AS price,
           CAST((SELECT arg_max(c.base_price, (c.listed_at, c.base_price)) FROM product_catalogue c
                 WHERE c.product_id = r.product_id AND c.listed_at <= r.valid_from) AS DECIMAL(12,2)) AS list_price,
           r.valid_from, r.valid_to
    FROM runs r
)
SELECT f.event_hash, f.product_id, f.event_time, f.price_at_event, h.price AS history_price, h.list_price,
       h.price <> f.price_at_event AS price_mismatch, h.price < h.list_price AS on_sale
FROM fact f LEFT JOIN hist h ON h.product_id = f.product_id AND h.valid_from <= f.event_time
     AND (h.valid_to IS NULL OR f.event_time < h.valid_to)
