"""Tiers, the overlay fan-out, funnels and disparate impact on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from cartlens.functions.cohorts import is_high_split, tier_label
from cartlens.operators import fairness, funnel
from tests.builders import event, events, overlay


def test_tier_edges_are_right_closed_and_split_is_strict(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 0.30, 0.50, 0.60, 1.0, 1.5, None]], "pct_minority double")
    got = df.select(tier_label().alias("t"), is_high_split().alias("h")).collect()
    assert [r.t for r in got] == ["low(<30%)", "low(<30%)", "mid(30-60%)", "mid(30-60%)", "high(>60%)", None, None]
    assert [r.h for r in got] == [False, False, False, True, True, True, False]


def test_overlay_fan_out_counts_an_event_per_overlay_row(spark):
    ev = events(spark, [event(user=1), event(user=None)])
    loc = overlay(spark, [(1, "00001", 0.1, 1), (1, "00002", 0.1, 1)])
    out = fairness.tier_funnel(ev, loc).collect()
    assert [(r.tier, r.n_views) for r in out] == [("low(<30%)", 2)]


def test_carts_without_views_give_null_rates_and_missing_tier_gives_null_di(spark):
    ev = events(spark, [event(etype="cart", user=1)])
    loc = overlay(spark, [(1, "00001", 0.1, 1)])
    row = fairness.tier_funnel(ev, loc, with_di=True).collect()[0]
    assert row.cart_per_view is None and row.di is None and row.passed is None
    d = fairness.disparate_impact_tiers(ev, loc).collect()[0]
    assert d.low_rate is None and d.di is None


def _published(spark):
    """The published tier counts, expanded into one row per event (users at shares 0.2 and 0.9)."""
    spec = [(1, 236_986, 7_555, 3_781), (2, 240_295, 6_106, 2_916)]
    parts = []
    for user, views, carts, buys in spec:
        for etype, n in (("view", views), ("cart", carts), ("purchase", buys)):
            parts.append(spark.range(n).select(F.lit(user).cast("bigint").alias("user_id"),
                                               F.lit(etype).alias("event_type")))
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    loc = overlay(spark, [(1, "00001", 0.2, 1), (2, "00002", 0.9, 1)])
    return ev, loc


def test_published_counts_give_both_published_ratios(spark):
    ev, loc = _published(spark)
    assert fairness.disparate_impact_tiers(ev, loc).collect()[0].di == pytest.approx(0.756)
    split = fairness.disparate_impact_split(ev, loc).collect()[0]
    assert round(split.di, 3) == pytest.approx(0.761)
    assert split.passed is False


def test_overall_funnel_rates_may_exceed_one_and_ignore_removals(spark):
    ev = events(spark, [event(etype="view"), event(etype="cart"), event(etype="cart"),
                        event(etype="remove_from_cart"), event(etype="View")])
    r = funnel.overall_funnel(ev).collect()[0]
    assert (r.n_views, r.n_carts, r.n_purchases) == (1, 2, 0)
    assert r.cart_per_view == 2.0 and r.purchase_per_cart == 0.0


def test_kl_divergence_matches_direct_formula(spark):
    import math

    ev = events(spark, [event(price=p, user=u) for p, u in [(1.0, 1), (2.0, 1), (10.0, 2), (10.0, 2), (5.0, 2)]])
    loc = overlay(spark, [(1, "00001", 0.9, 1), (2, "00002", 0.1, 1)])
    got = fairness.exposure_kl(ev, loc, bins=20).collect()[0]
    lo, hi = 1.0, 10.0
    w = (hi - lo) / 20

    def bins(ps):
        out = [0] * 20
        for p in ps:
            out[min(int((p - lo) // w), 19)] += 1
        return out

    a, b = bins([1.0, 2.0]), bins([10.0, 10.0, 5.0])
    want = sum(((x + 1) / 22) * math.log(((x + 1) / 22) / ((y + 1) / 23)) for x, y in zip(a, b))
    assert (got.n_a, got.n_b) == (2, 3)
    assert got.kl == pytest.approx(want)
