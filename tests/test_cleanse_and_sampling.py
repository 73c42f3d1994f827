"""Hashes, deduplication, quarantine, backfills and seeded sampling on hand-made rows."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartlens.operators import cleanse, exposure, sampling
from cartlens.schemas import EVENT_COLUMNS, FEED_PAYLOADS, PRODUCT_CATALOGUE, ZIP_REFERENCE
from cartlens.sources import feeds
from tests.builders import SESSION, at, event, events, overlay


def test_hash_shares_copies_and_splits_a_microsecond(spark):
    rows = [event(), event(user=9, price=5.0, session=" " + SESSION.upper()), event(t=at(0) + timedelta(microseconds=1))]
    h = [r.event_hash for r in cleanse.hash_events(events(spark, rows)).collect()]
    assert h[0] == h[1] != h[2] and len(h[0]) == 64


def test_deduplicate_is_idempotent_and_picks_smallest_user(spark):
    rows = [event(user=3), event(user=None), event(user=2), event(t=9)]
    once = cleanse.deduplicate(events(spark, rows))
    got = sorted(once.collect(), key=lambda r: r.event_time)
    assert [r.user_id for r in got] == [None, 1]
    twice = cleanse.deduplicate(once.select(*EVENT_COLUMNS))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_quarantine_reasons_are_sorted_and_rows_are_kept(spark):
    cat = spark.createDataFrame([(7, "s", 1, "a.b", None, 0.0, at(-9))], PRODUCT_CATALOGUE)
    rows = [event(), event(price=0.0, product=7), event(price=0.0, session="nope", etype="View"),
            event(t=at(0) + timedelta(days=60), price=-1.0)]
    q = cleanse.quarantine(events(spark, rows), cat).collect()
    assert len(q) == 4
    reasons = sorted(tuple(r.reasons) for r in q)
    assert reasons == [(), (), ("future_time", "negative_price"), ("no_session", "unknown_type", "unlisted_zero_price")]
    assert {r.status for r in q if r.reasons} == {"rejected"}


def test_backfill_uses_most_frequent_code_with_smallest_tie(spark):
    rows = [event(category=1, code="b.b"), event(category=1, code="a.a"), event(category=1, code=None),
            event(category=2, code=None), event(category=None, code=None)]
    got = sorted(r.category_code_filled for r in cleanse.backfill_category(events(spark, rows)).collect())
    assert got == ["a.a", "a.a", "b.b", "unmapped", "unmapped"]


def test_split_keeps_empty_segments(spark):
    rows = [event(code=c) for c in ("kids..toys", "home.kitchen.", "misc")]
    got = {r.category_code: (r.levels, r.depth, r.root, r.leaf) for r in
           cleanse.split_category_path(events(spark, rows)).collect()}
    assert got["kids..toys"] == (["kids", "", "toys"], 3, "kids", "toys")
    assert got["home.kitchen."][0] == ["home", "kitchen", ""] and got["misc"][1] == 1


def test_sample_is_exact_and_independent_of_partitioning(spark):
    ev = events(spark, [event(t=i % 50, user=i % 7) for i in range(300)])
    a = sampling.sample_rows(ev, 40, seed=3)
    b = sampling.sample_rows(ev.repartition(5), 40, seed=3)
    c = sampling.sample_rows(ev, 40, seed=4)
    assert a.count() == 40 and sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
    assert sampling.sample_rows(ev, 1000).count() == 300


def test_sticky_zip_is_a_reference_row_and_stable(spark):
    zips = spark.createDataFrame([(f"{i:05d}", "c", "CA", 1000 + i, i / 10) for i in range(10)], ZIP_REFERENCE)
    ev = events(spark, [event(user=u) for u in range(50)])
    a = {r.user_id: tuple(r)[1:] for r in sampling.assign_sticky(ev, zips).collect()}
    b = {r.user_id: tuple(r)[1:] for r in sampling.assign_sticky(ev.repartition(3), zips).collect()}
    assert a == b and len(a) == 50
    assert all(z[2] == 1000 + int(z[0]) for z in a.values())


def test_perturb_shares_are_within_four_sigma(spark):
    n = 20_000
    ev = spark.range(n).select(F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("event_time"),
                               F.lit("view").alias("event_type"), F.col("id").alias("product_id"),
                               F.lit(1).cast("bigint").alias("category_id"), F.lit("a.b").alias("category_code"),
                               F.lit("x").alias("brand"), F.lit(5.0).alias("price"),
                               F.lit(1).cast("bigint").alias("user_id"), F.lit(SESSION).alias("user_session"))
    out = sampling.perturb(ev, seed=42).agg(
        F.count_if(F.col("category_code").isNull()).alias("c"), F.count_if(F.col("brand").isNull()).alias("b"),
        F.count_if(F.col("price") == 0).alias("z"), F.count(F.lit(1)).alias("n")).collect()[0]
    assert out.n == n
    for got, p in ((out.c, 0.30), (out.b, 0.15), (out.z, 0.002)):
        assert abs(got / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_plant_bias_only_touches_top_tier_purchases_and_carts(spark):
    rows = [event(etype=t, user=u, t=i) for i in range(200) for t, u in (("purchase", 1), ("cart", 1), ("purchase", 2))]
    loc = overlay(spark, [(1, "1", 0.7, 1), (2, "2", 0.2, 1)])
    out = sampling.plant_fairness_bias(events(spark, rows), loc, seed=42)
    per = {(r.user_id, r.event_type): r["count"] for r in out.groupBy("user_id", "event_type").count().collect()}
    assert per[(2, "purchase")] == 200 and per.get((2, "view"), 0) == 0
    assert 0 < per[(1, "view")] < 400 and out.count() == 600


def test_identical_rows_are_sampled_as_separate_rows(spark):
    ev = events(spark, [event()] * 20 + [event(t=5)])
    assert sampling.sample_rows(ev, 7, seed=1).count() == 7
    assert sampling.sample_rows(ev, 25, seed=1).count() == 21


def test_brand_overrides_win_over_the_master(spark):
    log = events(spark, [event(product=1, brand=None), event(product=1, brand="y"), event(product=2, brand="b"),
                         event(product=2, brand="a"), event(product=2, brand=None), event(product=3, brand=None)])
    listed = spark.createDataFrame([(1, "s", 1, "a.b", "x", 1.0, at(0)), (1, "s", 1, "a.b", None, 1.0, at(9)),
                                    (2, "t", 1, "a.b", None, 1.0, at(0))], PRODUCT_CATALOGUE)
    overrides = cleanse.brand_overrides(log, listed)
    assert sorted(tuple(r) for r in overrides.collect()) == [(1, "x", True, 1, 1), (2, "a", False, 1, 1)]
    mended = cleanse.apply_product_master(log, listed, overrides)
    assert sorted((r.product_id, r.brand) for r in mended.collect()) == [(1, "x")] * 2 + [(2, "a")] * 3 + [(3, None)]


@pytest.mark.parametrize("n", [0, 1, 37, 4000, 9000, 9001, 20000])
def test_smallest_draws_are_found_in_slices(spark, monkeypatch, n):
    monkeypatch.setattr(sampling, "DRAW_SLICES", 4)
    monkeypatch.setattr(sampling, "FEW_DRAWS", 20)
    # A third of the rows share one draw.
    drawn = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, F.lit(0.3)).otherwise(F.pmod(F.xxhash64("id"), F.lit(1 << 52)) / 2.0**52).alias("_u"))
    want = sorted((r._u, r.id) for r in drawn.collect())[:n]
    assert sorted((r._u, r.id) for r in sampling._smallest_draws(drawn, n, ["id"]).collect()) == want


def test_interpolated_quantiles_match_spark_percentiles(spark):
    rows = [(f"t{i % 3}", None if i % 17 == 0 else (i * 7919 % 1000) / 8, i % 4 + 1) for i in range(500)] + [("one", 3.0, 1), ("none", None, 2)]
    weights = spark.createDataFrame(rows, "tier string, price double, weight long")
    for q in (0.0, 0.5, 0.99, 1.0):
        want = {r.tier: r.v for r in weights.groupBy("tier").agg(F.percentile("price", F.lit(q), F.col("weight")).alias("v")).collect() if r.v is not None}
        got = {r.tier: r.v for r in exposure.interpolated_quantile(weights, q, "v", buckets=8).collect()}
        assert got == pytest.approx(want, rel=1e-14)


def test_short_census_rows_lack_their_last_cells(spark):
    body = '[["ZCTA","POP_TOTAL","INCOME_MEDIAN"],["00601","10","5"],["00602","7"],["00603"],["00604","1","2","3"]]'
    payloads = spark.createDataFrame([("acs_2023.json", "census_acs", None, body)], FEED_PAYLOADS)
    found = {r.zip5: (r.total_pop, r.median_hh_income) for r in feeds.flatten_census(payloads).collect()}
    assert found == {"00601": (10, 5), "00602": (7, None), "00603": (None, None), "00604": (1, 2)}
