-- Fact events with the user's current ZIP and that ZIP's census values for the event's UTC year.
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
,
obs AS (
    SELECT user_id, observed_at, lpad(trim(zip), 5, '0') AS zip5, obs_id FROM address_observations
    WHERE regexp_full_match(trim(zip), '[0-9]{1,5}') AND user_id IS NOT NULL AND observed_at IS NOT NULL
), latest AS (
    SELECT user_id, observed_at, arg_max(zip5, obs_id) AS zip5 FROM obs GROUP BY user_id, observed_at
), current_zip AS (
    SELECT user_id, arg_max(zip5, observed_at) AS zip5 FROM latest GROUP BY user_id
)
, census_f AS (
    SELECT CAST(regexp_extract(file_name, '(\d{4})', 1) AS SMALLINT) AS year, CAST(body AS JSON) AS j
    FROM feed_payloads WHERE feed = 'census_acs'
), census_h AS (
    SELECT year, j, CAST(j -> 0 AS VARCHAR[]) AS header, CAST(json_array_length(j) AS INTEGER) AS n FROM census_f
), census_r AS (
    SELECT year, header, CAST(j -> CAST(i AS INTEGER) AS VARCHAR[]) AS row FROM census_h, range(1, 100000) AS t(i)
    WHERE i < n
), census AS (
    SELECT year, row[list_position(header, 'ZCTA')] AS zip5,
           CASE WHEN TRY_CAST(row[list_position(header, 'INCOME_MEDIAN')] AS INTEGER) >= 0
                THEN TRY_CAST(row[list_position(header, 'INCOME_MEDIAN')] AS INTEGER) END AS median_hh_income,
           CASE WHEN TRY_CAST(row[list_position(header, 'POP_TOTAL')] AS INTEGER) > 0 THEN TRY_CAST(round(100.0
                * TRY_CAST(row[list_position(header, 'RACE_BLACK')] AS INTEGER)
                / TRY_CAST(row[list_position(header, 'POP_TOTAL')] AS INTEGER), 2) AS DECIMAL(5,2)) END AS pct_black,
           CASE WHEN TRY_CAST(row[list_position(header, 'POP_TOTAL')] AS INTEGER) > 0 THEN TRY_CAST(round(100.0
                * TRY_CAST(row[list_position(header, 'ETH_HISPANIC')] AS INTEGER)
                / TRY_CAST(row[list_position(header, 'POP_TOTAL')] AS INTEGER), 2) AS DECIMAL(5,2)) END AS pct_hispanic
    FROM census_r
)
SELECT f.event_hash, f.event_time, f.event_type_code, f.user_id, f.product_id, f.price_at_event, c.zip5,
       s.median_hh_income,
       CAST(COALESCE(s.pct_black, 0) + COALESCE(s.pct_hispanic, 0) AS DECIMAL(6,2)) AS pct_minority,
       s.zip5 IS NOT NULL AS has_demographics
FROM fact f LEFT JOIN current_zip c ON c.user_id = f.user_id
LEFT JOIN census s ON s.zip5 = c.zip5 AND s.year = year(timezone('UTC', f.event_time))
