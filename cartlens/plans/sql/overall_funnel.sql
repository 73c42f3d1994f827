-- Views, carts, purchases and their rates over the whole event log.
WITH c AS (
    SELECT CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS n_views,
           CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS n_carts,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS n_purchases
    FROM ecommerce_events
)
SELECT n_views, n_carts, n_purchases,
       CASE WHEN n_views > 0 THEN round_even(CAST(n_carts AS DOUBLE) / n_views, 4) END AS cart_per_view,
       CASE WHEN n_carts > 0 THEN round_even(CAST(n_purchases AS DOUBLE) / n_carts, 4) END AS purchase_per_cart,
       CASE WHEN n_views > 0 THEN round_even(CAST(n_purchases AS DOUBLE) / n_views, 4) END AS purchase_per_view
FROM c
