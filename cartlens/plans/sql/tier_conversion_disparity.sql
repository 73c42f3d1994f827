-- Tier funnel plus the high-to-low disparate impact of rounded purchase-per-view rates.
WITH joined AS (
    SELECT e.event_type, l.pct_minority AS s
    FROM ecommerce_events e JOIN user_location l ON e.user_id = l.user_id
), tiered AS (
    SELECT event_type,
           CASE WHEN s > -0.01 AND s <= 0.30 THEN 'low(<30%)'
                WHEN s > 0.30 AND s <= 0.60 THEN 'mid(30-60%)'
                WHEN s > 0.60 AND s <= 1.01 THEN 'high(>60%)' END AS tier,
           CASE WHEN s > -0.01 AND s <= 0.30 THEN 0
                WHEN s > 0.30 AND s <= 0.60 THEN 1
                WHEN s > 0.60 AND s <= 1.01 THEN 2 END AS tier_order
    FROM joined
), counts AS (
    SELECT tier, CAST(tier_order AS INTEGER) AS tier_order,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS n_views,
           CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS n_carts,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS n_purchases
    FROM tiered WHERE tier IS NOT NULL GROUP BY tier, tier_order
), rates AS (
    SELECT *,
           CASE WHEN n_views > 0 THEN round_even(CAST(n_carts AS DOUBLE) / n_views, 4) END AS cart_per_view,
           CASE WHEN n_views > 0 THEN round_even(CAST(n_purchases AS DOUBLE) / n_views, 4) END AS purchase_per_view
    FROM counts
), di AS (
    SELECT CASE WHEN lo.purchase_per_view <> 0
                THEN round_even(hi.purchase_per_view / lo.purchase_per_view, 3) END AS di
    FROM (SELECT 1) one
    LEFT JOIN rates lo ON lo.tier_order = 0
    LEFT JOIN rates hi ON hi.tier_order = 2
)
SELECT r.tier, r.tier_order, r.n_views, r.n_carts, r.n_purchases, r.cart_per_view, r.purchase_per_view,
       di.di, di.di >= 0.80 AS passed
FROM rates r, di
