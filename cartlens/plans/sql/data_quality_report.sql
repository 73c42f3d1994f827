-- The fourteen event rules with counts, totals, shares and their severity-ranked issue numbers.
WITH e AS (SELECT * FROM ecommerce_events),
tot AS (SELECT count(*) AS n_all, count(category_code) AS n_codes FROM e),
gaps AS (
    SELECT (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY user_id, product_id, event_type ORDER BY event_time ASC NULLS FIRST)) / 1e6 AS g,
           user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL AS keyed
    FROM e
),
per_product AS (
    SELECT count(DISTINCT category_code) AS nc, count(DISTINCT brand) AS nb FROM e
    WHERE product_id IS NOT NULL GROUP BY product_id
),
joined AS (SELECT e.event_type, l.pct_minority FROM e JOIN user_location l ON l.user_id = e.user_id),
counts AS (
    SELECT 1 AS rule_no, (SELECT count(*) FROM e WHERE category_code IS NULL) AS n, (SELECT n_all FROM tot) AS t
    UNION ALL SELECT 2, (SELECT count(*) FROM e WHERE brand IS NULL), (SELECT n_all FROM tot)
    UNION ALL SELECT 3, (SELECT count(*) FROM e WHERE COALESCE(length(user_session), 0) = 0), (SELECT n_all FROM tot)
    UNION ALL SELECT 4, (SELECT COALESCE(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM e GROUP BY event_time, event_type, product_id,
                     category_id, category_code, brand, price, user_id, user_session)),
                     (SELECT n_all FROM tot)
    UNION ALL SELECT 5, (SELECT count(*) FROM gaps WHERE keyed AND g >= 0 AND g < 1), (SELECT n_all FROM tot)
    UNION ALL SELECT 6, (SELECT count(*) FROM e WHERE NOT COALESCE(event_type IN
                         ('view', 'cart', 'remove_from_cart', 'purchase'), false)), (SELECT n_all FROM tot)
    UNION ALL SELECT 7, (SELECT count(*) FROM e WHERE price < 0), (SELECT n_all FROM tot)
    UNION ALL SELECT 8, (SELECT count(*) FROM e WHERE price = 0), (SELECT n_all FROM tot)
    UNION ALL SELECT 9, (SELECT count(*) FROM e WHERE event_time > TIMESTAMPTZ '2024-04-01 00:00:00+00'),
                     (SELECT n_all FROM tot)
    UNION ALL SELECT 10, (SELECT count(*) FROM e WHERE category_code IS NOT NULL
                          AND NOT regexp_full_match(category_code, '[a-z0-9_]+(\.[a-z0-9_]+)+')),
                      (SELECT n_codes FROM tot)
    UNION ALL SELECT 11, (SELECT count(*) FROM per_product WHERE nc > 1), (SELECT count(*) FROM per_product)
    UNION ALL SELECT 12, (SELECT count(*) FROM per_product WHERE nb > 1), (SELECT count(*) FROM per_product)
    UNION ALL SELECT 13, (SELECT count(*) FROM joined WHERE pct_minority > 0.5 AND event_type = 'view'),
                      (SELECT count(*) FROM joined)
    UNION ALL SELECT 14, (SELECT count(*) FROM e WHERE user_id IS NULL OR NOT EXISTS
                          (SELECT 1 FROM user_location l WHERE l.user_id = e.user_id)), (SELECT n_all FROM tot)
),
meta AS (
    SELECT * FROM (VALUES
        (1, 'High', 'category_code is NULL'),
        (2, 'Medium', 'brand is NULL'),
        (3, 'High', 'user_session is NULL or empty'),
        (4, 'High', 'full-row copies beyond the first'),
        (5, 'Medium', 'repeat of the same user, product and type less than 1 s after the previous one'),
        (6, 'Critical', 'event_type NULL or not one of view, cart, remove_from_cart, purchase'),
        (7, 'Critical', 'price below 0'),
        (8, 'High', 'price equal to 0'),
        (9, 'Medium', 'event_time after the cut-off'),
        (10, 'Low', 'category_code is not a dotted lower-case path'),
        (11, 'High', 'product with more than one category_code'),
        (12, 'Medium', 'product with more than one brand'),
        (13, 'Critical', 'views by users in ZIPs with minority share above 0.5'),
        (14, 'Medium', 'user missing from the location overlay')
    ) AS m(rule_no, severity, description)
),
ledger AS (
    SELECT c.rule_no, m.severity, CAST(c.n AS BIGINT) AS n_violations, CAST(c.t AS BIGINT) AS n_total,
           CASE WHEN c.t > 0 THEN round_even(CAST(c.n AS DOUBLE) * 100 / c.t, 4) ELSE 0.0 END AS pct,
           m.description
    FROM counts c JOIN meta m ON m.rule_no = c.rule_no
)
SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1
            WHEN 'Medium' THEN 2 ELSE 3 END, pct DESC, rule_no) AS INTEGER) AS issue_no,
       CAST(rule_no AS INTEGER) AS rule_no, severity, n_violations, n_total, pct, description
FROM ledger
