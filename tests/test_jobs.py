"""Jobs without SQL statements, checked by brute force, round trips or sampling bounds."""

import json
import math

from pyspark.sql import functions as F

from cartlens.operators import catalog, lineage, sampling
from cartlens.plans import analysis, jobs
from cartlens.schemas import PRODUCT_CATALOGUE
from tests.builders import at, event, events


def test_approximate_profile_within_five_percent(spark, sf01):
    approx = {r.column_name: r.n_unique for r in analysis.approx_column_profile(spark, sf01).collect()}
    exact = {r.column_name: r.n_unique for r in analysis.column_profile(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_metrics_document_is_json_with_every_section(spark, sf001):
    rows = {r.section: r.payload for r in jobs.eda_metrics_document(spark, sf001).collect()}
    doc = json.loads(rows.pop("document"))
    assert set(doc) == set(rows) and {"dataset", "funnel", "tier_funnel", "disparate_impact"} <= set(doc)
    assert all(json.loads(v) == doc[k] for k, v in rows.items())
    assert doc["dataset"][0]["n_rows"] == spark.read.parquet(f"{sf001}/ecommerce_events.parquet").count()


def test_rule_catalogue_counts_match_direct_filters(spark):
    ev = events(spark, [event(price=-1.0), event(price=0.0), event(code=None), event(brand=None, user=None)])
    rules = [dict(zip(("rule_id", "name", "table_name", "dimension", "severity", "sql_test", "threshold"), r))
             for r in catalog.DEFAULT_RULES]
    got = {r.name: (r.n_violations, r.passed) for r in catalog.evaluate_catalogue(rules, {"ecommerce_events": ev}).collect()}
    for r in rules:
        assert got[r["name"]][0] == ev.where(F.coalesce(F.expr(r["sql_test"]), F.lit(False))).count()
    assert got["negative_price"] == (1, False) and got["future_time"] == (0, True)


def test_lineage_expands_every_target(spark):
    edges = lineage.lineage_edges(lineage.migration_map(spark)).collect()
    expected = sum(len(t.split("+")) for _, t, _ in lineage.MIGRATION_MAP)
    assert len(edges) == expected
    assert all(e.source_column is None for e in edges if e.source_table == "(none)")


def test_acquisition_samples_and_overlays_every_sampled_user(spark, sf001):
    report = jobs.acquire_events_with_overlay(spark, sf001, n=500).collect()[0]
    assert report.n_sampled == 500
    sample = spark.read.parquet(report.events_path)
    users = sample.where("user_id is not null").select("user_id").distinct().count()
    assert report.n_overlay_users == users


def test_weighted_draw_follows_tier_weights(spark):
    cat = spark.createDataFrame([(p, f"s{p}", 1, "a.b", "x", float(p), at(0)) for p in range(1, 6)], PRODUCT_CATALOGUE)
    ranked = sampling.ranked_products(cat)
    weights = sampling.product_weights(ranked)
    n = 6000
    rows = events(spark, [event(t=i, user=1) for i in range(n)]).withColumn("tier", F.lit(2))
    drawn = sampling.weighted_draw(rows, weights, seed=7)
    counts = {r.drawn_product_id: r["count"] for r in drawn.groupBy("drawn_product_id").count().collect()}
    assert sum(counts.values()) == n
    w = {p: math.exp(1.6 * ((p - 1) / 4) * (0.15 + 0.35 * 2)) for p in range(1, 6)}
    total = sum(w.values())
    for p, wp in w.items():
        share = wp / total
        assert abs(counts.get(p, 0) / n - share) <= 4 * math.sqrt(share * (1 - share) / n)


def test_weighted_quantiles_match_sorted_lists(spark):
    import random

    from cartlens.operators.exposure import weighted_quantiles

    rng = random.Random(5)
    rows = [("a", round(rng.uniform(0, 500), 2), rng.randint(1, 4)) for _ in range(400)]
    rows += [("b", 7.5, 3), ("c", 1.0, 1), ("c", 1.0, 2), ("c", 9.0, 1)]
    w = spark.createDataFrame(rows, "tier string, price double, weight long")
    got = {r.tier: (r.n_prices, r.p50, r.p99) for r in weighted_quantiles(w, buckets=16).collect()}
    for tier in ("a", "b", "c"):
        values = sorted(p for t, p, k in rows if t == tier for _ in range(k))
        n = len(values)
        want = (n, values[max(math.ceil(0.5 * n), 1) - 1], values[max(math.ceil(0.99 * n), 1) - 1])
        assert got[tier] == want


def test_jobs_write_only_inside_a_fresh_folder(spark, sf001, tmp_path):
    from cartlens.plans import quality

    (tmp_path / "keep.txt").write_text("left alone")
    (tmp_path / "dq_ledger").mkdir()
    (tmp_path / "dq_ledger" / "keep.txt").write_text("left alone")
    ledger = quality.data_quality_report(spark, sf001, out_dir=str(tmp_path))
    assert ledger.count() == 14
    assert (tmp_path / "keep.txt").read_text() == "left alone"
    assert (tmp_path / "dq_ledger" / "keep.txt").read_text() == "left alone"
    runs = [p for p in tmp_path.iterdir() if p.name.startswith("data_quality_report-")]
    assert len(runs) == 1 and (runs[0] / "dq_ledger").is_dir()
