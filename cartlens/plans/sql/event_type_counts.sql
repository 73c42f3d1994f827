-- Frequency of each non-NULL event type, ranked by count then value.
SELECT event_type, n, CAST(row_number() OVER (ORDER BY n DESC, event_type) AS INTEGER) AS rank
FROM (SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM ecommerce_events
      WHERE event_type IS NOT NULL GROUP BY event_type)
