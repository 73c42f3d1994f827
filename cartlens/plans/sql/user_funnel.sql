-- Views, carts and purchases per non-NULL user.
SELECT user_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS n_views,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS n_carts,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS n_purchases
FROM ecommerce_events WHERE user_id IS NOT NULL GROUP BY user_id
