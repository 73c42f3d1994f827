-- Products whose events carry more than one distinct category code or brand.
WITH per AS (
    SELECT product_id, list_sort(list_distinct(list(category_code))) AS codes,
           list_sort(list_distinct(list(brand))) AS brands
    FROM ecommerce_events WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(len(codes) AS INTEGER) AS n_codes, CAST(len(brands) AS INTEGER) AS n_brands,
       codes, brands, len(codes) > 1 AS code_conflict, len(brands) > 1 AS brand_conflict
FROM per WHERE len(codes) > 1 OR len(brands) > 1
