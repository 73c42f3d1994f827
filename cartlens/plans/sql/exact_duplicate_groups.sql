-- Rows equal in every column (NULL equal to NULL) that occur two or more times.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       CAST(count(*) AS BIGINT) AS n_copies
FROM ecommerce_events GROUP BY ALL HAVING count(*) >= 2
