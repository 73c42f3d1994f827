-- Seconds since the previous event of the same user, product and type, in time order.
SELECT user_id, product_id, event_type, event_time,
       CASE WHEN user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
            THEN (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
                  PARTITION BY user_id, product_id, event_type ORDER BY event_time ASC NULLS FIRST)) / 1e6
       END AS gap_seconds
FROM ecommerce_events
