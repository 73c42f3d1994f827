-- Events per UTC hour up to the reporting cut-off, zero-filled between the first and last hour.
WITH h AS (
    SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start FROM ecommerce_events
    WHERE event_time IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), c AS (SELECT hour_start, count(*) AS n FROM h GROUP BY hour_start),
spine AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c
)
SELECT spine.hour_start, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_events
FROM spine LEFT JOIN c ON c.hour_start = spine.hour_start
