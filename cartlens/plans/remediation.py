"""Remedy jobs: clean the whole event log by the quality rules' remedies, and measure what that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import quality, remediation
from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.workspace import new_run_dir


def remedied_log(spark: SparkSession, root: str, out_dir: str | None = None) -> remediation.RemediedLog:
    """Write ``clean_events``, ``set_aside`` by reason, and ``category_curation_queue``; raises unless all rows are accounted for."""
    out = new_run_dir(spark, "remediate_event_log", out_dir)
    events, catalogue = read_events(spark, root), read_table(spark, root, "product_catalogue")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}", compression="zstd")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    groups = written(remediation.accepted_groups(events, catalogue), "_accepted")
    chosen = remediation.survivors(groups)
    # Stored, the codes are known to be few and need no shuffle of the events.
    codes = written(remediation.usual_codes(catalogue), "_usual_codes")
    clean = written(remediation.with_masters(chosen.where("first"), events, catalogue, read_user_location(spark, root), codes), "clean_events")
    aside = remediation.rejected_rows(events, catalogue).unionByName(remediation.repeated_rows(groups)) \
        .unionByName(remediation.debounced_rows(chosen))
    aside.write.partitionBy("reason").parquet(f"{out}/set_aside")
    aside = spark.read.schema(aside.schema).parquet(f"{out}/set_aside").select(*remediation.ASIDE_COLUMNS)
    kept, put_aside, given = clean.count(), aside.count(), events.count()
    if kept + put_aside != given:
        raise RuntimeError(f"of {given} events {kept} were kept and {put_aside} set aside")
    return remediation.RemediedLog(clean, aside, written(remediation.codes_to_curate(events, catalogue), "category_curation_queue"))


def remediate_event_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The event log after all remedies: rejected, repeated and debounced rows set aside, attributes from the masters."""
    return remedied_log(spark, root, out_dir).clean


def remediation_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The fourteen quality rules and the disparate impact before and after the remedies, with the remedy of each rule."""
    location = read_user_location(spark, root)
    clean = remediate_event_log(spark, root, out_dir).select(*EVENT_COLUMNS)

    def measured(events: DataFrame, when: str) -> DataFrame:
        return quality.rule_counts(events, location).select(
            "rule_no", F.col("n_violations").alias(f"n_{when}"), quality.violated_share().alias(f"pct_{when}"), F.col("di").alias(f"di_{when}"))

    return measured(read_events(spark, root), "before").join(measured(clean, "after"), "rule_no").select(
        "rule_no", "n_before", "pct_before", "n_after", "pct_after", "di_before", "di_after", quality.remedy().alias("remedy"))
