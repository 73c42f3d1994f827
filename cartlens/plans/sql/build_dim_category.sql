-- Category tree: one row per prefix of every valid path of at most five levels.
WITH paths AS (
    SELECT category_code, min(category_id) AS source_category_id FROM ecommerce_events
    WHERE regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+') AND len(string_split(category_code, '.')) <= 5
    GROUP BY category_code
), prefixes AS (
    SELECT DISTINCT array_to_string(string_split(category_code, '.')[1:i], '.') AS full_path,
           string_split(category_code, '.')[i] AS name, CAST(i AS SMALLINT) AS level
    FROM paths, range(1, 6) AS r(i)
    WHERE i <= len(string_split(category_code, '.'))
), keyed AS (
    SELECT CAST(row_number() OVER (ORDER BY full_path) AS BIGINT) AS category_id, * FROM prefixes
)
SELECT k.category_id, p.category_id AS parent_id, k.name, k.level, k.full_path, s.source_category_id
FROM keyed k
LEFT JOIN keyed p ON k.level > 1 AND p.full_path = regexp_replace(k.full_path, '\.[^.]*$', '')
LEFT JOIN paths s ON s.category_code = k.full_path
