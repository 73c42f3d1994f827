-- Density histogram of trimmed viewed prices in 60 equal bins over each of the low and high tiers' ranges.
WITH tiered AS (
    SELECT e.price,
           CASE WHEN l.pct_minority > -0.01 AND l.pct_minority <= 0.30 THEN 'low'
                WHEN l.pct_minority > 0.60 AND l.pct_minority <= 1.01 THEN 'high' END AS tier
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
    WHERE e.event_type = 'view'
), q AS (
    SELECT tier, quantile_cont(price, 0.99) AS q99 FROM tiered WHERE tier IS NOT NULL GROUP BY tier
), kept AS (
    SELECT t.tier, t.price FROM tiered t JOIN q ON q.tier = t.tier WHERE t.price > 0 AND t.price < q.q99
), rng AS (
    SELECT tier, count(*) AS n_tier,
           CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
           CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
    FROM kept GROUP BY tier
), w AS (SELECT *, (hi - lo) / 60 AS w FROM rng),
binned AS (
    SELECT k.tier, least(greatest(
               CASE WHEN k.price < w.lo + floor((k.price - w.lo) / w.w) * w.w THEN floor((k.price - w.lo) / w.w)
                    WHEN k.price >= w.lo + (floor((k.price - w.lo) / w.w) + 1) * w.w THEN floor((k.price - w.lo) / w.w) + 2
                    ELSE floor((k.price - w.lo) / w.w) + 1 END, 1), 60) AS bin
    FROM kept k JOIN w ON w.tier = k.tier
), counts AS (SELECT tier, bin, count(*) AS n FROM binned GROUP BY tier, bin)
SELECT w.tier, CAST(r.b AS INTEGER) AS bin, w.lo + (r.b - 1) * w.w AS bin_start, w.lo + r.b * w.w AS bin_end,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n, COALESCE(c.n, 0) / (w.n_tier * w.w) AS density
FROM w, range(1, 61) AS r(b) LEFT JOIN counts c ON c.tier = w.tier AND c.bin = r.b
