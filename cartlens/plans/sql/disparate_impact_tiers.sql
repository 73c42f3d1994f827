-- Disparate impact from purchase-per-view rates rounded to 4 dp, high tier over low tier.
WITH joined AS (
    SELECT e.event_type, l.pct_minority AS s
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
), agg AS (
    SELECT count(*) FILTER (WHERE s > -0.01 AND s <= 0.30 AND event_type = 'view') AS lv,
           count(*) FILTER (WHERE s > -0.01 AND s <= 0.30 AND event_type = 'purchase') AS lp,
           count(*) FILTER (WHERE s > 0.60 AND s <= 1.01 AND event_type = 'view') AS hv,
           count(*) FILTER (WHERE s > 0.60 AND s <= 1.01 AND event_type = 'purchase') AS hp
    FROM joined
), r AS (
    SELECT CASE WHEN lv > 0 THEN round_even(CAST(lp AS DOUBLE) / lv, 4) END AS low_rate,
           CASE WHEN hv > 0 THEN round_even(CAST(hp AS DOUBLE) / hv, 4) END AS high_rate
    FROM agg
)
SELECT low_rate, high_rate,
       CASE WHEN low_rate <> 0 THEN round_even(high_rate / low_rate, 3) END AS di,
       CAST(0.80 AS DOUBLE) AS threshold,
       CASE WHEN low_rate <> 0 THEN round_even(high_rate / low_rate, 3) END >= 0.80 AS passed
FROM r
