-- Row count and distinct non-NULL users and products of the event log.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products
FROM ecommerce_events
