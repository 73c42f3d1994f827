-- Four fairness metrics per model version and UTC week, share above 0.5 against the rest.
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
    SELECT f.event_hash, f.event_time, f.user_id, f.product_id, f.event_type_code, CAST(f.price_at_event AS DECIMAL(18,2)) AS price,
           COALESCE(m.mv, d.model_version_id) AS model_version_id,
           CASE WHEN m.mv IS NOT NULL THEN 'recommendation' WHEN d.model_version_id IS NOT NULL THEN 'deployment' END
               AS source
    FROM fact f LEFT JOIN rec_match m ON m.event_hash = f.event_hash
    LEFT JOIN model_versions d ON m.mv IS NULL AND d.deployed_at <= f.event_time
         AND (d.retired_at IS NULL OR f.event_time < d.retired_at)
)
, weekly AS (
    SELECT a.model_version_id, CAST(date_trunc('week', timezone('UTC', a.event_time)) AS DATE) AS week_start,
           CAST(count(*) FILTER (WHERE COALESCE(l.pct_minority > 0.5, false) AND a.event_type_code = 'view') AS BIGINT) AS views_a,
           CAST(count(*) FILTER (WHERE COALESCE(l.pct_minority > 0.5, false) AND a.event_type_code = 'purchase') AS BIGINT) AS purchases_a,
           CAST(count(*) FILTER (WHERE NOT COALESCE(l.pct_minority > 0.5, false) AND a.event_type_code = 'view') AS BIGINT) AS views_b,
           CAST(count(*) FILTER (WHERE NOT COALESCE(l.pct_minority > 0.5, false) AND a.event_type_code = 'purchase') AS BIGINT) AS purchases_b
    FROM attributed a JOIN user_location l ON l.user_id = a.user_id
    WHERE a.model_version_id IS NOT NULL
    GROUP BY 1, 2
), weekly_di AS (
    SELECT model_version_id, week_start, 'minority>50' AS group_a, 'minority<=50' AS group_b, views_a, purchases_a,
           views_b, purchases_b,
           CASE WHEN (CASE WHEN views_b > 0 THEN CAST(purchases_b AS DOUBLE) / views_b ELSE 0 END) <> 0
                THEN (CASE WHEN views_a > 0 THEN CAST(purchases_a AS DOUBLE) / views_a ELSE 0 END)
                     / (CAST(purchases_b AS DOUBLE) / views_b) END AS di
    FROM weekly
)
, served AS (
    SELECT a.*, CAST(date_trunc('week', timezone('UTC', a.event_time)) AS DATE) AS week_start, COALESCE(l.pct_minority > 0.5, false) AS high
    FROM attributed a JOIN user_location l ON l.user_id = a.user_id WHERE a.model_version_id IS NOT NULL
), views AS (SELECT * FROM served WHERE event_type_code = 'view'),
ratios AS (
    SELECT model_version_id, week_start, avg(price) FILTER (high) / NULLIF(avg(price) FILTER (NOT high), 0) AS value
    FROM views GROUP BY ALL
), spans AS (
    SELECT model_version_id, week_start, min(price) AS lo, max(price) AS hi, count(*) FILTER (high) AS n_a, count(*) FILTER (NOT high) AS n_b
    FROM views WHERE price > 0 GROUP BY ALL
), bins AS (SELECT s.*, unnest(range(20)) AS bin FROM spans s),
filled AS (
    SELECT b.model_version_id, b.week_start, b.bin, b.n_a, b.n_b, count(*) FILTER (v.high) AS a, count(*) FILTER (NOT v.high) AS b
    FROM bins b LEFT JOIN views v ON v.model_version_id = b.model_version_id AND v.week_start = b.week_start AND v.price > 0
         AND (v.price - b.lo) * 20 >= b.bin * (b.hi - b.lo)
         AND ((v.price - b.lo) * 20 < (b.bin + 1) * (b.hi - b.lo) OR b.bin = 19)
         AND (b.hi > b.lo OR b.bin = 0)
    GROUP BY ALL
), divergences AS (
    SELECT model_version_id, week_start, sum((a + 1) / (n_a + 20) * ln(((a + 1) / (n_a + 20)) / ((b + 1) / (n_b + 20)))) AS value
    FROM filled WHERE n_a > 0 AND n_b > 0 GROUP BY ALL
), bought AS (
    SELECT model_version_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week_start, user_id, product_id, min(event_time) AS t
    FROM attributed WHERE event_type_code = 'purchase' AND model_version_id IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT b.*, COALESCE(l.pct_minority > 0.5, false) AS high, EXISTS (
        SELECT 1 FROM recommendations r WHERE r.user_id = b.user_id AND r.product_id = b.product_id
        AND r.model_version_id = b.model_version_id AND r.rec_timestamp < b.t) AS hit
    FROM bought b JOIN user_location l ON l.user_id = b.user_id
), opportunities AS (
    SELECT model_version_id, week_start, avg(CAST(hit AS INT)) FILTER (high) / NULLIF(avg(CAST(hit AS INT)) FILTER (NOT high), 0) AS value
    FROM flagged GROUP BY ALL
), metrics AS (
    SELECT model_version_id, week_start, 'disparate_impact_v2p' AS metric_type, di AS metric_value, 0.85 AS threshold FROM weekly_di
    UNION ALL SELECT model_version_id, week_start, 'exposure_kl_div', value, 0.10 FROM divergences
    UNION ALL SELECT model_version_id, week_start, 'price_exposure_ratio', value, 1.25 FROM ratios
    UNION ALL SELECT model_version_id, week_start, 'equal_opportunity', value, 0.80 FROM opportunities
)
SELECT model_version_id, week_start, metric_type, 'minority>50' AS group_a, 'minority<=50' AS group_b, metric_value,
       CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN metric_type IN ('disparate_impact_v2p', 'equal_opportunity') THEN metric_value >= threshold ELSE metric_value <= threshold END AS passed
FROM metrics WHERE metric_value IS NOT NULL
