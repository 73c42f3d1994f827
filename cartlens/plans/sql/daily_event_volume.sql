-- Events per UTC day, zero-filled between the first and the last day with events.
WITH d AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM ecommerce_events WHERE event_time IS NOT NULL
), c AS (SELECT day, count(*) AS n FROM d GROUP BY day),
spine AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c
)
SELECT spine.day, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_events FROM spine LEFT JOIN c ON c.day = spine.day
