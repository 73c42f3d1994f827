"""Quality jobs: the fourteen-rule issue ledger and the rule-level drill-downs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import quality
from cartlens.sources.tables import read_events, read_user_location
from cartlens.workspace import new_run_dir

LEDGER_COLUMNS = ["issue_no", "rule_no", "severity", "n_violations", "n_total", "pct", "description"]


def issue_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen rules with counts, shares and severity rank (not written)."""
    return quality.issue_ledger(quality.rule_counts(read_events(spark, root), read_user_location(spark, root)))


def data_quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate the rules, write the numbered ledger and the per-severity rule counts.

    Returns the ledger as written. Tables go to ``out_dir`` (default: a fresh folder
    under the session's checkpoint folder).
    """
    out = new_run_dir(spark, "data_quality_report", out_dir)
    ledger = issue_ledger(spark, root)
    ledger.coalesce(1).write.mode("overwrite").parquet(f"{out}/dq_ledger")
    written = spark.read.parquet(f"{out}/dq_ledger")
    quality.severity_summary(written).write.mode("overwrite").parquet(f"{out}/dq_severity_summary")
    return written.select(*LEDGER_COLUMNS)


def dq_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.severity_summary(issue_ledger(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.exact_duplicate_groups(read_events(spark, root))


def product_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_attribute_conflicts(read_events(spark, root))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_events(read_events(spark, root), read_user_location(spark, root))


def rule_violations(spark: SparkSession, root: str, out_dir: str | None = None,
                    previous_path: str | None = None) -> DataFrame:
    """Offending rows per row rule, keyed by row hash; also writes the violation table.

    The violation table at ``previous_path`` (if given) is carried forward: new offenders
    are appended with this run's capture time and earlier open violations whose row no
    longer offends are marked resolved. Returns this run's (rule_name, row_pk, n_rows).
    """
    out = new_run_dir(spark, "rule_violations", out_dir)
    current = quality.rule_violations(read_events(spark, root))
    current.write.mode("overwrite").parquet(f"{out}/rule_violations")
    written = spark.read.parquet(f"{out}/rule_violations")
    previous = spark.read.parquet(previous_path) if previous_path else None
    quality.update_violations(written, previous, datetime.now(timezone.utc)).write.mode("overwrite") \
        .parquet(f"{out}/dq_violation")
    return written
