"""Multi-output jobs: the metrics document, acquisition, the rule catalogue and lineage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import catalog, exposure, fairness, funnel, lineage, profile, quality, sampling
from cartlens.operators.cohorts import tier_price_weights
from cartlens.schemas import ECOMMERCE_EVENTS
from cartlens.sources import landing
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.workspace import new_run_dir


def _section(name: str, df: DataFrame, order: list[str]) -> DataFrame:
    """One row: the section name and its rows as a JSON array, in a fixed order."""
    s = F.struct(*[F.col(c) for c in df.columns])
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], s.alias("_row"))
    agg = df.agg(F.sort_array(F.collect_list(keyed)).alias("_rows"))
    return agg.select(F.lit(name).alias("section"),
                      F.to_json(F.transform("_rows", lambda r: r["_row"])).alias("payload"))


def eda_metrics_document(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile, funnel, price exposure, tier funnel and disparate impact in one JSON document.

    Every section is a small aggregate (one row per column, tier or metric), so the
    document is assembled from bounded row lists. Writes ``eda_metrics.json`` and returns
    one row per section plus the whole document.
    """
    out = new_run_dir(spark, "eda_metrics_document", out_dir)
    events, loc = read_events(spark, root), read_user_location(spark, root)
    tier_price_weights(events, loc).write.parquet(f"{out}/_tier_prices")
    weights = spark.read.parquet(f"{out}/_tier_prices")
    sections = [
        _section("dataset", profile.dataset_summary(events), ["n_rows"]),
        _section("events_profile", profile.column_profile(events, "ecommerce_events"), ["column_name"]),
        _section("overlay_profile", profile.column_profile(loc, "user_location"), ["column_name"]),
        _section("funnel", funnel.overall_funnel(events), ["n_views"]),
        _section("price_exposure", exposure.price_exposure(weights), ["tier_order"]),
        _section("tier_funnel", fairness.tier_funnel(events, loc), ["tier_order"]),
        _section("disparate_impact", fairness.disparate_impact_tiers(events, loc), ["di"]),
        _section("disparate_impact_split", fairness.disparate_impact_split(events, loc), ["di"]),
    ]
    doc = sections[0]
    for s in sections[1:]:
        doc = doc.unionByName(s)
    doc = doc.coalesce(1)
    doc.write.mode("overwrite").parquet(f"{out}/sections")
    written = spark.read.parquet(f"{out}/sections")
    # Section names are plain identifiers, so they need no JSON escaping as keys.
    members = F.sort_array(F.collect_list(F.concat(F.lit('"'), F.col("section"), F.lit('":'), F.col("payload"))))
    whole = written.agg(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"))
    whole.write.mode("overwrite").text(f"{out}/eda_metrics.json")
    return written.unionByName(whole.select(F.lit("document").alias("section"), F.col("document").alias("payload")))


def acquire_events_with_overlay(spark: SparkSession, root: str, out_dir: str | None = None,
                                n: int = 500_000, seed: int = 42, glob: str = "ecommerce_events*",
                                fmt: str = "parquet") -> DataFrame:
    """Scan the landing folder, sample ``n`` events, give each sampled user a sticky ZIP.

    Writes ``ecommerce_events`` (the typed sample) and ``user_location`` (the stand-in
    overlay from the ZIP reference) and returns a one-row report of the counts.
    """
    out = new_run_dir(spark, "acquire_events_with_overlay", out_dir)
    landed = landing.type_events(landing.scan_landing(spark, root, glob, fmt, ECOMMERCE_EVENTS))
    sample = sampling.sample_rows(landed, n, seed)
    sample.write.mode("overwrite").parquet(f"{out}/ecommerce_events")
    events = spark.read.schema(ECOMMERCE_EVENTS).parquet(f"{out}/ecommerce_events")
    overlay = sampling.assign_sticky(events, read_table(spark, root, "zip_reference"), seed)
    overlay.write.mode("overwrite").parquet(f"{out}/user_location")
    loc = spark.read.parquet(f"{out}/user_location")
    return spark.createDataFrame(
        [(landed.count(), events.count(), loc.count(), f"{out}/ecommerce_events", f"{out}/user_location")],
        "n_landed bigint, n_sampled bigint, n_overlay_users bigint, events_path string, overlay_path string")


def run_rule_catalog(spark: SparkSession, root: str, out_dir: str | None = None,
                     rules: DataFrame | None = None) -> DataFrame:
    """Evaluate a stored rule catalogue against its thresholds and add it to the issue ledger.

    The catalogue (default: :data:`cartlens.operators.catalog.DEFAULT_RULES`) is written as
    ``dq_rule``; results are written as ``dq_rule_results`` and appended, in ledger form,
    after the fourteen built-in rules in ``dq_ledger``. Returns the rule results.
    """
    out = new_run_dir(spark, "run_rule_catalog", out_dir)
    rules_df = rules if rules is not None else catalog.default_catalogue(spark)
    rules_df.write.mode("overwrite").parquet(f"{out}/dq_rule")
    stored = [r.asDict() for r in spark.read.parquet(f"{out}/dq_rule").collect()]
    tables = {name: read_table(spark, root, name) for name in {r["table_name"] for r in stored}}
    results = catalog.evaluate_catalogue(stored, tables)
    results.write.mode("overwrite").parquet(f"{out}/dq_rule_results")
    written = spark.read.parquet(f"{out}/dq_rule_results")
    events, loc = read_events(spark, root), read_user_location(spark, root)
    ledger = quality.issue_ledger(quality.rule_counts(events, loc)).select(
        "rule_no", "severity", "n_violations", "n_total", "pct", "description")
    catalogue_rows = written.select((F.lit(100) + F.col("rule_id")).cast("int").alias("rule_no"), "severity",
                                    "n_violations", "n_total", "pct", F.col("name").alias("description"))
    ledger.unionByName(catalogue_rows).write.mode("overwrite").parquet(f"{out}/dq_ledger")
    return written.select("rule_id", "name", "table_name", "dimension", "severity", "n_violations", "n_total",
                          "pct", "threshold", "passed")


def lineage_edges(spark: SparkSession, root: str, out_dir: str | None = None,
                  lineage_table: str | None = None) -> DataFrame:
    """Column-level lineage of the migration with the non-NULL values read per source column.

    Appends the records, stamped with the capture time, to the lineage table
    (``lineage_table``, kept across runs; by default one in this run's folder).
    """
    out = new_run_dir(spark, "lineage_edges", out_dir)
    table = lineage_table or f"{out}/data_lineage"
    edges = lineage.lineage_edges(lineage.migration_map(spark))
    sources = [r["source_table"] for r in edges.select("source_table").distinct().collect()
               if r["source_table"] != "(none)"]
    counts = lineage.source_value_counts({s: read_table(spark, root, s) for s in sources}, edges)
    stamp = datetime.now(timezone.utc)
    rec = (edges.join(counts, ["source_table", "source_column"], "left")
           .withColumn("captured_at", F.lit(stamp)))
    rec.write.mode("append").parquet(table)
    return (spark.read.parquet(table).where(F.col("captured_at") == F.lit(stamp))
            .select("source_table", "source_column", "target_table", "target_column", "transform",
                    "n_source_values", "captured_at"))
