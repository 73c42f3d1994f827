-- Missing category codes filled with the most frequent code of the category ID, else 'unmapped'.
WITH counts AS (
    SELECT category_id, category_code, count(*) AS n FROM ecommerce_events
    WHERE category_id IS NOT NULL AND category_code IS NOT NULL GROUP BY ALL
), best AS (
    SELECT category_id, category_code AS mapped FROM (
        SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY n DESC, category_code) AS rn FROM counts)
    WHERE rn = 1
)
SELECT e.*, COALESCE(e.category_code, b.mapped, 'unmapped') AS category_code_filled
FROM ecommerce_events e LEFT JOIN best b ON b.category_id = e.category_id
