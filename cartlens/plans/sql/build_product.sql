-- Product master: latest non-NULL brand and valid code per product, unbranded flag and first sighting.
SELECT product_id,
       arg_max(brand, (event_time, brand)) FILTER (WHERE brand IS NOT NULL AND event_time IS NOT NULL) AS brand,
       arg_max(category_code, (event_time, category_code)) FILTER (WHERE event_time IS NOT NULL
           AND regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+')
           AND len(string_split(category_code, '.')) <= 5) AS category_code,
       count(brand) = 0 AS is_unbranded, min(event_time) AS first_seen
FROM ecommerce_events WHERE product_id IS NOT NULL GROUP BY product_id
