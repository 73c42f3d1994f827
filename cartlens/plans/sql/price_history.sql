-- Type-2 price runs per product with the catalogue list price in force at each run's start.
WITH obs AS (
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
)
SELECT r.product_id, CAST(r.price AS DECIMAL(12,2)) AS price,
       CAST((SELECT arg_max(c.base_price, (c.listed_at, c.base_price)) FROM product_catalogue c
             WHERE c.product_id = r.product_id AND c.listed_at <= r.valid_from) AS DECIMAL(12,2)) AS list_price,
       r.valid_from, r.valid_to
FROM runs r
