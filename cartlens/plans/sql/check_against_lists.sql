-- Event rows with a zero price of a product not listed as free, or a code not in the catalogue.
WITH free AS (SELECT DISTINCT product_id FROM product_catalogue WHERE base_price = 0),
codes AS (SELECT DISTINCT category_code FROM product_catalogue WHERE category_code IS NOT NULL),
flagged AS (
    SELECT e.*, f.product_id IS NOT NULL AS is_free, c.category_code IS NOT NULL AS canonical
    FROM ecommerce_events e LEFT JOIN free f ON f.product_id = e.product_id
    LEFT JOIN codes c ON c.category_code = e.category_code
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       'zero_price_not_free' AS reason
FROM flagged WHERE price = 0 AND NOT is_free
UNION ALL
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       'code_not_canonical' AS reason
FROM flagged WHERE category_code IS NOT NULL AND NOT canonical
