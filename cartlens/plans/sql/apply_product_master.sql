-- Brand and category of each event taken from the product's latest catalogue listing.
WITH master AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                   ORDER BY listed_at DESC, base_price DESC, sku DESC) AS rn FROM product_catalogue)
    WHERE rn = 1
)
SELECT e.event_time, e.event_type, e.product_id,
       CASE WHEN m.product_id IS NOT NULL THEN m.category_id ELSE e.category_id END AS category_id,
       CASE WHEN m.product_id IS NOT NULL THEN m.category_code ELSE e.category_code END AS category_code,
       CASE WHEN m.product_id IS NOT NULL THEN m.brand ELSE e.brand END AS brand,
       e.price, e.user_id, e.user_session, m.product_id IS NOT NULL AS in_master
FROM ecommerce_events e LEFT JOIN master m ON m.product_id = e.product_id
