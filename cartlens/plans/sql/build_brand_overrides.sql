-- Brand of each product whose events lack it or name another one.
WITH listed AS (
    SELECT DISTINCT ON (product_id) product_id, brand FROM product_catalogue WHERE brand IS NOT NULL
    ORDER BY product_id, listed_at DESC, brand DESC
),
usual AS (
    SELECT DISTINCT ON (product_id) product_id, brand
    FROM (SELECT product_id, brand, count(*) AS n FROM ecommerce_events WHERE brand IS NOT NULL GROUP BY product_id, brand)
    ORDER BY product_id, n DESC, brand
)
SELECT e.product_id, COALESCE(l.brand, u.brand) AS brand, l.brand IS NOT NULL AS from_catalogue,
       count(*) FILTER (e.brand IS NULL) AS n_filled, count(*) FILTER (e.brand <> COALESCE(l.brand, u.brand)) AS n_corrected
FROM ecommerce_events e LEFT JOIN listed l ON l.product_id = e.product_id LEFT JOIN usual u ON u.product_id = e.product_id
WHERE e.product_id IS NOT NULL AND COALESCE(l.brand, u.brand) IS NOT NULL
GROUP BY e.product_id, l.brand, u.brand
HAVING count(*) FILTER (e.brand IS DISTINCT FROM COALESCE(l.brand, u.brand)) > 0
