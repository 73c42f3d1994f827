-- Each cart event of the fact with the user's next purchase or removal of the product; at equal times a purchase wins.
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
fact AS (
    SELECT event_hash, any_value(event_time) AS event_time, any_value(event_type) AS event_type,
           arg_min(user_id, (user_id, price)) AS user_id, any_value(product_id) AS product_id
    FROM accepted GROUP BY event_hash
),
decided AS (
    SELECT c.event_hash, min(d.event_time) AS decided_at
    FROM fact c JOIN fact d ON d.user_id = c.user_id AND d.product_id = c.product_id AND d.event_time > c.event_time
    WHERE c.event_type = 'cart' AND d.event_type IN ('purchase', 'remove_from_cart')
    GROUP BY c.event_hash
)
SELECT c.event_hash, c.user_id, c.product_id, c.event_time AS added_at,
       CASE WHEN d.decided_at IS NULL THEN 'abandoned'
            WHEN EXISTS (SELECT 1 FROM fact b WHERE b.user_id = c.user_id AND b.product_id = c.product_id
                         AND b.event_time = d.decided_at AND b.event_type = 'purchase') THEN 'bought'
            ELSE 'removed' END AS outcome,
       d.decided_at
FROM fact c LEFT JOIN decided d ON d.event_hash = c.event_hash
WHERE c.event_type = 'cart'
