"""The remedied event log and the provenance load on hand-made rows; all events and feature values are made up."""

import re

from pyspark.sql import functions as F

from cartlens.config import AS_OF
from cartlens.operators import cleanse, provenance, quality as rules, remediation, warehouse
from cartlens.plans import quality, remediation as jobs
from cartlens.schemas import ECOMMERCE_EVENTS, FEATURE_SNAPSHOTS, PRODUCT_CATALOGUE, RECOMMENDATIONS, USER_LOCATION
from tests.builders import SESSION, T0, at, event, events

SCHEMAS = {"ecommerce_events": ECOMMERCE_EVENTS, "product_catalogue": PRODUCT_CATALOGUE, "user_location": USER_LOCATION}


def _landed(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_row_is_kept_or_set_aside_by_the_first_step_that_removes_it(spark, tmp_path):
    rows = [
        event(0, brand=None, code=None), event(0, brand=None, code=None), event(0, user=1, price=2.0, brand="z"),  # one hash
        event(1.5), event(3.2), event(5.2, product=2, category=20, code=None, brand="odd"), event(9, price=-1.0), event(9, etype="click"),
        event(10, session=f" {SESSION.upper()} ", product=3, category=30, code="q.r", brand="own", user=9), event(None, session=None)]
    catalogue = [(1, "s1", 11, "a.c", None, 1.0, T0), (1, "s1", 12, None, "listed", 1.0, at(-5)), (2, "s2", 21, None, None, 1.0, T0),
                 (4, "s4", 21, "m.n", None, 1.0, T0), (5, "s5", 21, "k.l", None, 1.0, T0)]
    root = _landed(spark, tmp_path, ecommerce_events=rows, product_catalogue=catalogue, user_location=[(1, "00001", 0.9, 1)] * 2)
    log = jobs.remedied_log(spark, root, str(tmp_path / "out"))
    clean = {r.event_time.second: r for r in log.clean.collect()}
    assert log.clean.count() == 3 and sorted(clean) == [0, 5, 10]
    assert (clean[0].category_id, clean[0].category_code, clean[0].brand, clean[0].has_location) == (11, "a.c", "listed", True)
    assert (clean[5].category_id, clean[5].category_code, clean[5].brand) == (21, "k.l", "odd")
    assert (clean[10].category_id, clean[10].category_code, clean[10].user_session, clean[10].has_location) == (30, "unmapped", SESSION, False)
    aside = {(r.reason, tuple(r.details)): r.n for r in log.set_aside.groupBy("reason", "details").agg(F.count("*").alias("n")).collect()}
    assert aside == {("repeated", ()): 2, ("debounced", ()): 2, ("rejected", ("negative_price",)): 1, ("rejected", ("unknown_type",)): 1,
                     ("rejected", ("missing_field", "no_session")): 1}
    assert {(r.category_code, r.n_events, r.n_products) for r in log.curation_queue.collect()} == {("a.b", 6, 1), ("q.r", 1, 1)}


def test_ties_within_a_burst_keep_the_smallest_hash(spark):
    other = SESSION.replace("0", "1")
    groups = remediation.accepted_groups(events(spark, [event(0), event(0, session=other), event(1)]), spark.createDataFrame([], PRODUCT_CATALOGUE))
    chosen = remediation.survivors(groups).orderBy("event_time", "event_hash").collect()
    assert [r.first for r in chosen] == [True, False, False]


def test_accepted_events_are_shuffled_once_and_bursts_go_on_past_midnight(spark, capsys):
    log = events(spark, [event(86_399), event(86_399), event(86_400.5), event(86_402.5), event(86_399, user=2), event(86_401.5, user=2)])
    chosen = remediation.survivors(remediation.accepted_groups(log, spark.createDataFrame([], PRODUCT_CATALOGUE)))
    chosen.explain()
    assert len(re.findall(r"Exchange hashpartitioning\(.*event_type", capsys.readouterr().out)) == 1
    # The two users' events at the same time have one hash, so the first user's stays.
    assert [(r.user_id, r.first) for r in chosen.orderBy("event_time").collect()] == [(1, True), (1, False), (2, True), (1, True)]


def test_only_zero_prices_meet_the_catalogue(spark, capsys):
    rows = events(spark, [event(0), event(1, price=0.0), event(2, price=0.0, product=2), event(3, price=None)])
    tagged = cleanse.quarantine(rows, spark.createDataFrame([(2, "s", 1, None, None, 0.0, T0)], PRODUCT_CATALOGUE))
    tagged.explain("extended")
    plan = capsys.readouterr().out.partition("Optimized Logical Plan")[2].partition("Physical Plan")[0]
    assert re.search(r"Union[\s\S]*Join LeftOuter[^\n]*\n[^\n]*(\n[^\n]*)?price#\d+ = 0.0", plan)
    assert [r.reasons for r in tagged.orderBy("event_time").collect()] == [[], ["unlisted_zero_price"], [], ["missing_field"]]


def test_facts_are_ordered_by_hash_without_shuffling_it(spark, capsys):
    log = events(spark, [event(0, product=i) for i in range(9)] + [event(1)])
    facts = warehouse.number_facts(warehouse.fact_survivors(warehouse.accepted_hashed(log, spark.createDataFrame([], PRODUCT_CATALOGUE))))
    facts.explain()
    assert "event_hash" not in re.search(r"rangepartitioning\((.*)\)", capsys.readouterr().out)[1]
    rows = facts.orderBy("event_id").collect()
    assert len(rows) == 10 and rows == sorted(rows, key=lambda r: (r.event_time, r.event_hash))


def test_duplicates_are_counted_by_short_keys(spark, capsys):
    log = events(spark, [event(0, code=None, brand="x"), event(0, code="x", brand=None), event(0, code="x", brand=None)])
    counts = rules.duplicate_count(log)
    counts.explain()
    assert "hashpartitioning(event_time" not in capsys.readouterr().out
    assert [tuple(r) for r in counts.collect()] == [(4, 1, 3)]


def test_empty_log_is_remedied_to_nothing(spark, tmp_path):
    root = _landed(spark, tmp_path, ecommerce_events=[], product_catalogue=[], user_location=[])
    report = jobs.remediation_report(spark, root, str(tmp_path / "out")).collect()
    assert sorted(r.rule_no for r in report) == list(range(1, 15)) and all(r.n_before == r.n_after == 0 and r.remedy for r in report)


def test_remedies_leave_no_violation_they_can_mend(spark, sf001):
    report = {r.rule_no: r for r in jobs.remediation_report(spark, sf001).collect()}
    ledger = {r.rule_no: r for r in quality.issue_ledger(spark, sf001).collect()}
    assert all((report[n].n_before, report[n].pct_before) == (ledger[n].n_violations, ledger[n].pct) for n in report)
    assert [n for n in (1, 3, 4, 5, 6, 7, 12) if report[n].n_after] == []
    assert report[13].di_before == ledger[13].di and all(report[n].di_before is None for n in report if n != 13)


def test_refused_recommendations_take_their_features_along(spark):
    key = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} {'string' if name == 'session_uuid' else 'long'}")
    parents = {"user": key("user_id", 1), "dim_session": key("session_uuid", SESSION), "product": key("product_id", 1), "dim_model_version": key("model_version_id", 1)}
    rec = lambda i, user=1, session=SESSION, product=1, model=1, when=T0, rank=1: (i, user, session, product, model, when, rank, 0.5)
    recs = spark.createDataFrame([rec(1), rec(1), rec(2, session=f" {SESSION.upper()}", rank=200), rec(3, rank=0), rec(4, when=at(31 * 86400 + 1), user=2),
                                  rec(5, session="x", product=7, model=9, rank=201), rec(6, when=AS_OF)], RECOMMENDATIONS)
    snapshots = spark.createDataFrame([(1, 1, "price", "1"), (2, 1, "zip5", "1"), (3, 1, "Zip5", None), (4, 3, "price", "1"), (5, 9, "city", "1")], FEATURE_SNAPSHOTS)
    judged = provenance.judged_recommendations(recs, parents)
    features = provenance.judged_features(snapshots, judged)
    assert {r.snapshot_id: r.reasons for r in features.collect()} == {
        1: [], 2: ["blocked_feature"], 3: [], 4: ["refused_recommendation"], 5: ["blocked_feature", "no_recommendation"]}
    assert {tuple(r[:2]) + (tuple(r.reasons),) + tuple(r[3:]) for r in provenance.load_summary(judged, features).collect()} == {
        (1, "loaded", (), 2, 1), (2, "loaded", (), 0, 0), (3, "refused", ("bad_rank",), 0, 1), (4, "refused", ("future_time", "unknown_user"), 0, 0),
        (5, "refused", ("bad_rank", "unknown_model", "unknown_product", "unknown_session"), 0, 0), (6, "loaded", (), 0, 0),
        (9, "refused", ("no_recommendation",), 0, 1)}
