"""The fourteen-rule ledger and its drill-downs on hand-made rows."""


from pyspark.sql import functions as F

from cartlens.functions.events import plain_decimal
from cartlens.operators.profile import approximate_distinct_counts
from cartlens.operators import quality
from cartlens.operators.temporal import debounce, time_since_previous
from tests.builders import at, event, events, utc, overlay, utc


def _counts(spark, rows, loc_rows=((1, "00001", 0.9, 1),)):
    c = quality.rule_counts(events(spark, rows), overlay(spark, list(loc_rows)))
    return {r.rule_no: (r.n_violations, r.n_total) for r in c.collect()}


def test_three_identical_rows_with_null_brand(spark):
    c = _counts(spark, [event(brand=None)] * 3)
    assert c[4] == (2, 3) and c[5] == (2, 3) and c[2] == (3, 3)


def test_rapid_repeat_and_debounce_edges(spark):
    rows = [event(t=t) for t in (0, 0.999, 1.999, 4.0)]
    assert _counts(spark, rows)[5][0] == 1
    kept = debounce(events(spark, rows)).select("event_time").collect()
    assert sorted(utc(r.event_time) for r in kept) == [at(0), at(4.0)]


def test_burst_rule_examples(spark):
    rows = [event(t=t) for t in (0, 1.5, 3.0, 6.0)]
    kept = sorted(utc(r.event_time) for r in debounce(events(spark, rows)).collect())
    assert kept == [at(0), at(6.0)]


def test_gaps_are_null_for_null_keys_and_zero_for_ties(spark):
    rows = [event(t=0), event(t=0), event(t=5), event(t=1, user=None)]
    g = time_since_previous(events(spark, rows)).collect()
    assert sorted((r.gap_seconds for r in g), key=lambda x: (x is not None, x)) == [None, None, 0.0, 5.0]


def test_null_type_and_null_price(spark):
    c = _counts(spark, [event(etype=None, price=None)])
    assert c[6][0] == 1 and c[7][0] == 0 and c[8][0] == 0


def test_malformed_codes_count_over_non_null_codes(spark):
    c = _counts(spark, [event(code=x) for x in ("a.b", "a", "A.b", "a..b", None)])
    assert c[10] == (3, 4)


def test_brand_conflicts_ignore_nulls(spark):
    rows = [event(product=1, brand="x"), event(product=1, brand=None), event(product=2, brand="x"),
            event(product=2, brand="y")]
    assert _counts(spark, rows)[12] == (1, 2)
    conf = quality.product_attribute_conflicts(events(spark, rows)).collect()
    assert [(r.product_id, r.brands) for r in conf] == [(2, ["x", "y"])]


def test_orphans_include_null_users(spark):
    ev = events(spark, [event(user=1), event(user=2), event(user=None)])
    orphans = quality.orphan_events(ev, overlay(spark, [(1, "00001", 0.5, 1)])).collect()
    assert sorted((r.user_id for r in orphans), key=lambda x: (x is not None, x)) == [None, 2]
    assert _counts(spark, [event(user=1), event(user=2), event(user=None)],
                   [(1, "00001", 0.5, 1)])[14] == (2, 3)


def test_empty_table_gives_fourteen_clean_rules(spark):
    led = quality.issue_ledger(quality.rule_counts(events(spark, []), overlay(spark, [])))
    rows = led.collect()
    assert len(rows) == 14 and {r.pct for r in rows} == {0.0}
    assert sorted(r.issue_no for r in rows) == list(range(1, 15))
    summary = {r.severity: r.n_rules for r in quality.severity_summary(led).collect()}
    assert summary == {"Critical": 3, "High": 5, "Medium": 5, "Low": 1}


def test_ledger_order_is_severity_then_share_then_rule(spark):
    rows = [event(code=None, brand=None, price=0.0)] + [event()] * 3
    led = quality.issue_ledger(quality.rule_counts(events(spark, rows), overlay(spark, [(1, "1", 0.9, 1)])))
    order = [r.rule_no for r in led.orderBy("issue_no").collect()]
    assert order[:3] == [13, 6, 7]
    assert order.index(1) < order.index(8) < order.index(3)


def test_rule_violations_group_copies_under_one_row_hash(spark):
    ev = events(spark, [event(price=-1.0)] * 2 + [event(price=0.0)])
    v = {(r.rule_name, r.n_rows) for r in quality.rule_violations(ev).collect()}
    assert v == {("negative_price", 2), ("zero_price", 1)}


def test_duplicate_count_grows_by_appended_copies(spark):
    from cartlens.operators.sampling import append_replays

    ev = events(spark, [event(t=i) for i in range(400)])
    grown = append_replays(ev, seed=1, fraction=0.05)
    added = grown.count() - 400
    dup = quality.duplicate_count(grown).collect()[0].n_violations
    assert dup == added and added > 0


def test_violation_table_appends_new_and_resolves_gone(spark):
    from datetime import datetime, timezone

    first = spark.createDataFrame([("zero_price", "a", 1), ("null_brand", "b", 1)], "rule_name string, row_pk string, n_rows long")
    t1, t2 = datetime(2024, 4, 1, tzinfo=timezone.utc), datetime(2024, 4, 2, tzinfo=timezone.utc)
    v1 = quality.update_violations(first, None, t1)
    second = spark.createDataFrame([("zero_price", "a", 1), ("bad_code", "c", 2)], "rule_name string, row_pk string, n_rows long")
    v2 = {(r.rule_name, r.row_pk): (utc(r.captured_at), utc(r.resolved_at)) for r in
          quality.update_violations(second, v1, t2).collect()}
    assert v2 == {("zero_price", "a"): (t1, None), ("null_brand", "b"): (t1, t2), ("bad_code", "c"): (t2, None)}


def test_orphan_flag_keeps_every_row(spark):
    ev = events(spark, [event(user=1), event(user=2), event(user=None)])
    flagged = quality.orphan_events(ev, overlay(spark, [(1, "00001", 0.5, 1)]), flag=True).collect()
    assert sorted(r.is_orphan for r in flagged) == [False, True, True]


def test_overlay_duplicates_can_be_collapsed_or_refused(spark):
    import pytest
    from cartlens.operators.cohorts import attach_overlay, per_user_counts

    ev = per_user_counts(events(spark, [event(user=1)]))
    loc = overlay(spark, [(1, "00001", 0.2, 1), (1, "00002", 0.9, 1)])
    assert attach_overlay(ev, loc).count() == 2
    assert [r.pct_minority for r in attach_overlay(ev, loc, "dedupe").collect()] == [0.2]
    with pytest.raises(ValueError):
        attach_overlay(ev, loc, "error")


def test_doubles_are_written_as_plain_decimals(spark):
    numbers = {1e7: "10000000.0", 1e-4: "0.0001", 12.5: "12.5", -1.0: "-1.0", 12345678.0: "12345678.0",
               123456789.25: "123456789.25", -2.5e-5: "-0.000025", 1e22: "1" + "0" * 22 + ".0", 0.0: "0.0"}
    rows = spark.createDataFrame([(n,) for n in [*numbers, None]], "n double").select("n", plain_decimal(F.col("n")).alias("t"))
    assert {r.n: r.t for r in rows.collect()} == numbers | {None: None}


def test_approximate_distinct_counts_cover_empty_text_and_null(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, '', string(id % 3)) as few", "cast(null as double) as none")
    found = {r.column_name: r.n_unique for r in approximate_distinct_counts(rows).collect()}
    assert abs(found["id"] - 20_000) <= 1000 and found["few"] == 3 and found["none"] == 0
