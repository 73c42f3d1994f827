-- Each distinct category path split into its levels, depth, root and leaf.
SELECT category_code, string_split(category_code, '.') AS levels,
       CAST(len(string_split(category_code, '.')) AS INTEGER) AS depth,
       string_split(category_code, '.')[1] AS root, string_split(category_code, '.')[-1] AS leaf
FROM (SELECT DISTINCT category_code FROM ecommerce_events WHERE category_code IS NOT NULL)
