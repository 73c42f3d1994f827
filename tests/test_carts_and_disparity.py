"""Cart outcomes, profile history, disparity explanations and data exports on hand-made rows."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cartlens.operators import carts, disparity
from cartlens.plans import analysis
from tests.builders import at, event, events, overlay, utc

DAY = 86_400


def outcomes(spark, steps):
    """``(number, outcome, seconds)`` of cart steps given as ``(seconds, type, user, product)``."""
    rows = [(str(number), user, product, at(t), kind) for number, (t, kind, user, product) in enumerate(steps)]
    facts = spark.createDataFrame(rows, "event_hash string, user_id long, product_id long, event_time timestamp, event_type_code string")
    return {int(r.event_hash): (r.outcome, r.decided_at and (utc(r.decided_at) - at(0)).total_seconds())
            for r in carts.cart_outcomes(facts).collect()}


def test_cart_outcomes(spark):
    assert outcomes(spark, [(1, "cart", 1, 1), (2, "cart", 1, 1), (3, "purchase", 1, 1), (4, "remove_from_cart", 1, 1)]) == {
        0: ("bought", 3), 1: ("bought", 3)}
    # A decision at the same time as the cart event is not later; of two at one time the purchase wins.
    assert outcomes(spark, [(1, "cart", 1, 1), (1, "purchase", 1, 1), (5, "remove_from_cart", 1, 1), (5, "purchase", 1, 1)]) == {
        0: ("bought", 5)}
    # Other users and products decide nothing; days without steps lie between a cart event and its decision.
    assert outcomes(spark, [(1, "cart", 1, 1), (2, "purchase", 2, 1), (2, "purchase", 1, 2), (2, "view", 1, 1),
                            (9 * DAY, "remove_from_cart", 1, 1), (10 * DAY, "cart", 1, 1)]) == {
        0: ("removed", 9 * DAY), 5: ("abandoned", None)}


def test_profile_history_adds_late_rows_without_reading_earlier_ones(spark, tmp_path):
    first = [event(t, price=float(t), brand=None if t < 3 else "x", user=t) for t in range(10)] + [event(DAY, user=3, session="")]
    late = [event(20, price=100.0, user=77), event(2 * DAY, price=None, user=88), (None, *event()[1:])]
    store = str(tmp_path / "days")
    analysis.add_to_profile(events(spark, first), store, 0)
    analysis.add_to_profile(events(spark, late), store, 1)
    analysis.add_to_profile(events(spark, late), store, 1)
    found = {(r.event_day.day, r.column_name): r for r in analysis.read_profile(spark, store).collect()}
    assert len(found) == 3 * 9
    assert found[1, "user_id"][2:6] == (11, 0, 11, 11)
    assert found[1, "brand"][2:6] == (11, 3, 1, 1)
    assert found[2, "user_id"][2:6] == (1, 0, 1, 11)
    assert found[2, "user_session"].n_unique_to_date == 2
    assert found[3, "user_id"].n_unique_to_date == 12
    assert found[1, "price"].median in (4.0, 5.0, 6.0) and found[3, "price"].median is None
    assert found[1, "user_id"].median is None


def test_profile_history_is_close_to_exact_counts(spark, sf01):
    log = spark.read.parquet(f"{sf01}/ecommerce_events.parquet").where("event_time is not null").cache()
    found = {(r.event_day, r.column_name): r for r in analysis.column_profile_history(spark, sf01).collect()}
    day = F.to_date("event_time")
    for name in ("user_id", "user_session", "price"):
        firsts = log.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(day).alias("first")).groupBy("first").count().collect()
        for row in log.groupBy(day.alias("day")).agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col(name).isNull()).alias("nulls"), F.count_distinct(name).alias("unique"),
                F.sort_array(F.collect_list("price")).alias("prices")).collect():
            got = found[row.day, name]
            to_date = sum(r["count"] for r in firsts if r["first"] <= row.day)
            assert (got.n_rows, got.n_null) == (row.n, row.nulls)
            assert abs(got.n_unique - row.unique) <= max(1, 0.05 * row.unique)
            assert abs(got.n_unique_to_date - to_date) <= max(1, 0.05 * to_date)
            if name == "price":
                off = 0.01 * len(row.prices) + 1
                places = [i for i, price in enumerate(row.prices, 1) if price == got.median]
                assert places[0] - off <= 0.5 * len(row.prices) <= places[-1] + off
    log.unpersist()


def test_disparity_at_equal_prices(spark):
    # Both groups buy half of what they view at each price; the group above the split views more of the dearer one, which sells less.
    rows = [event(user=1, price=1.0)] * 4 + [event(user=1, price=1.0, etype="purchase")] * 2 + [event(user=1, price=9.0)] * 16 \
        + [event(user=1, price=9.0, etype="purchase")] * 2 + [event(user=2, price=1.0)] * 16 \
        + [event(user=2, price=1.0, etype="purchase")] * 8 + [event(user=2, price=9.0)] * 8 + [event(user=2, price=9.0, etype="purchase")] \
        + [event(user=2, price=0.0), event(user=2, price=0.5, etype="purchase"), event(user=3), event(user=1, etype="View")]
    homes = overlay(spark, [(1, "10001", 0.9, 1), (2, "10002", None, 1)])
    found = disparity.explain_disparity(disparity.price_counts(events(spark, rows), homes)).orderBy("band").collect()
    # 20 of 44 views cost 1; the purchase below every viewed price is in the first band.
    assert [tuple(r)[:7] for r in found] == [(1, 0.5, 0.5, 0, 0, 0, 1), (5, 1.0, 1.0, 4, 2, 16, 8), (10, 9.0, 9.0, 16, 2, 8, 1)]
    assert found[0].di == pytest.approx((4 / 20) / (10 / 24)) and found[0].di_same_prices == pytest.approx((8 + 1) / 9)
    only_bought = disparity.price_counts(events(spark, [event(etype="purchase")]), overlay(spark, [(1, "10001", 0.9, 1)]))
    assert disparity.explain_disparity(only_bought).count() == 0


def test_proxy_features(spark):
    recs = spark.createDataFrame([(u, u, 1) for u in range(8)] * 2, "rec_id long, user_id long, model_version_id long")
    homes = overlay(spark, [(u, "10001", 0.9 if u < 4 else 0.1, 1) for u in range(8)])
    values = [(u, name, value) for u in range(8) for name, value in (
        ("area", "a" if u < 4 else "b"), ("coin", str(u % 2)), ("same", "x"), ("own", str(u)), ("gone", None))]
    snapshots = spark.createDataFrame([*values, (99, "area", "c")], "rec_id long, feature_name string, feature_value string")
    found = {r.feature_name: r[2:] for r in disparity.proxy_features(snapshots, recs, homes).collect()}
    assert found == {"area": (8, 2, 1.0), "coin": (8, 2, 0.0), "same": (8, 1, 0.0), "own": (8, 8, 0.0)}
