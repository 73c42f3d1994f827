-- KL divergence of viewed prices of the share-above-0.5 cohort from the rest over 20 shared bins.
WITH v AS (
    SELECT e.price, COALESCE(l.pct_minority > 0.5, false) AS hi
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view' AND e.price > 0
), b AS (SELECT min(price) AS lo, max(price) AS hi_p, (max(price) - min(price)) / 20 AS w FROM v),
g AS (
    SELECT v.hi, CASE WHEN b.w > 0 THEN least(greatest(
               CASE WHEN v.price < b.lo + (floor((v.price - b.lo) / b.w)) * b.w THEN floor((v.price - b.lo) / b.w)
                    WHEN v.price >= b.lo + (floor((v.price - b.lo) / b.w) + 1) * b.w THEN floor((v.price - b.lo) / b.w) + 2
                    ELSE floor((v.price - b.lo) / b.w) + 1 END, 1), 20) ELSE 1 END AS bin
    FROM v, b
), n AS (SELECT count(*) FILTER (WHERE hi) AS n_a, count(*) FILTER (WHERE NOT hi) AS n_b FROM v),
bins AS (
    SELECT r.i AS bin, count(g.bin) FILTER (WHERE g.hi) AS a, count(g.bin) FILTER (WHERE NOT g.hi) AS bb
    FROM range(1, 21) AS r(i) LEFT JOIN g ON g.bin = r.i GROUP BY r.i
)
SELECT CAST(n.n_a AS BIGINT) AS n_a, CAST(n.n_b AS BIGINT) AS n_b,
       CASE WHEN n.n_a > 0 AND n.n_b > 0 THEN sum(((a + 1.0) / (n.n_a + 20)) *
            ln(((a + 1.0) / (n.n_a + 20)) / ((bb + 1.0) / (n.n_b + 20)))) END AS kl
FROM bins, n GROUP BY n.n_a, n.n_b
