-- Each product's current base price and its 0-1 position among all products by price then ID.
WITH cur AS (
    SELECT product_id, arg_max(base_price, (listed_at, base_price)) AS base_price FROM product_catalogue
    GROUP BY product_id
)
SELECT product_id, base_price,
       CASE WHEN count(*) OVER () > 1
            THEN (row_number() OVER (ORDER BY base_price, product_id) - 1) / (count(*) OVER () - 1.0)
            ELSE 0.0 END AS price_rank
FROM cur
