-- Model version per fact event: latest earlier recommendation in its session, else the live deployment.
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
, rec_match AS (
    SELECT f.event_hash, arg_max(r.model_version_id, (r.rec_timestamp, r.rec_id)) AS mv
    FROM fact f JOIN recommendations r ON r.user_id = f.user_id AND r.product_id = f.product_id
         AND lower(trim(r.session_uuid)) = f.session_uuid AND r.rec_timestamp <= f.event_time
    GROUP BY f.event_hash
), attributed AS (
    SELECT f.event_hash, f.event_time, f.user_id, f.product_id, f.event_type_code,
           COALESCE(m.mv, d.model_version_id) AS model_version_id,
           CASE WHEN m.mv IS NOT NULL THEN 'recommendation' WHEN d.model_version_id IS NOT NULL THEN 'deployment' END
               AS source
    FROM fact f LEFT JOIN rec_match m ON m.event_hash = f.event_hash
    LEFT JOIN model_versions d ON m.mv IS NULL AND d.deployed_at <= f.event_time
         AND (d.retired_at IS NULL OR f.event_time < d.retired_at)
)
SELECT * FROM attributed
