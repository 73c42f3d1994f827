-- Views and purchases by tenths of the viewed prices, with the disparate impact as it is and at equal prices.
WITH joined AS (
    SELECT e.event_type, e.price, COALESCE(l.pct_minority > 0.5, false) AS high
    FROM ecommerce_events e JOIN user_location l ON l.user_id = e.user_id
    WHERE e.event_type IN ('view', 'purchase') AND e.price > 0
), prices AS (
    SELECT price, count(*) FILTER (WHERE event_type = 'view') AS views FROM joined GROUP BY price
), upto AS (
    SELECT price, sum(views) OVER (ORDER BY price) AS cheaper, sum(views) OVER () AS n FROM prices
), bands AS (
    SELECT CAST(greatest((10 * cheaper + n - 1) // n, 1) AS INTEGER) AS band, price FROM upto WHERE n > 0
), counted AS (
    SELECT band, min(price) AS min_price, max(price) AS max_price,
           count(*) FILTER (WHERE high AND event_type = 'view') AS high_views,
           count(*) FILTER (WHERE high AND event_type = 'purchase') AS high_purchases,
           count(*) FILTER (WHERE NOT high AND event_type = 'view') AS low_views,
           count(*) FILTER (WHERE NOT high AND event_type = 'purchase') AS low_purchases
    FROM joined JOIN bands USING (price) GROUP BY band
)
SELECT *,
       (sum(high_purchases) OVER () / nullif(sum(high_views) OVER (), 0))
           / nullif(sum(low_purchases) OVER () / nullif(sum(low_views) OVER (), 0), 0) AS di,
       sum(low_views * high_purchases / nullif(high_views, 0)) FILTER (WHERE high_views > 0 AND low_views > 0) OVER ()
           / nullif(sum(low_purchases) FILTER (WHERE high_views > 0 AND low_views > 0) OVER (), 0) AS di_same_prices
FROM counted
