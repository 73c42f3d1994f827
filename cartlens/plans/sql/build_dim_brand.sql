-- Distinct non-NULL brands numbered in binary order of the brand name.
SELECT CAST(row_number() OVER (ORDER BY brand_name) AS BIGINT) AS brand_id, brand_name
FROM (SELECT DISTINCT brand AS brand_name FROM ecommerce_events WHERE brand IS NOT NULL)
