"""Landing jobs: typed tables from landed files, and the text export of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.schemas import ECOMMERCE_EVENTS, USER_LOCATION
from cartlens.sources import landing
from cartlens.sources.tables import read_events
from cartlens.workspace import new_run_dir


def land_event_log(spark: SparkSession, root: str, out_dir: str | None = None,
                   fmt: str = "parquet", glob: str = "ecommerce_events*") -> DataFrame:
    """Read landed event files under the declared schema and write a typed event table.

    Writes ``events`` and a one-row ``landing_report`` (rows read, rows written) and
    returns the written table.
    """
    out = new_run_dir(spark, "land_event_log", out_dir)
    raw = landing.scan_landing(spark, root, glob, fmt, ECOMMERCE_EVENTS)
    typed = landing.type_events(raw)
    typed.write.mode("overwrite").parquet(f"{out}/events")
    written = spark.read.schema(ECOMMERCE_EVENTS).parquet(f"{out}/events")
    report = spark.createDataFrame([(raw.count(), written.count())], "rows_read bigint, rows_written bigint")
    report.write.mode("overwrite").parquet(f"{out}/landing_report")
    return written


def land_user_overlay(spark: SparkSession, root: str, out_dir: str | None = None,
                      fmt: str = "parquet", glob: str = "user_location*") -> DataFrame:
    """Read the landed overlay with ZIP as text, add absent columns and write a typed table."""
    out = new_run_dir(spark, "land_user_overlay", out_dir)
    raw = landing.scan_landing(spark, root, glob, fmt, USER_LOCATION)
    typed = landing.type_overlay(raw)
    typed.write.mode("overwrite").parquet(f"{out}/user_location")
    return spark.read.schema(USER_LOCATION).parquet(f"{out}/user_location")


def export_events_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the event log as header CSV with UTC time text; returns the exported rows."""
    out = new_run_dir(spark, "export_events_text", out_dir)
    text = landing.events_as_text(read_events(spark, root))
    landing.write_csv(text, f"{out}/ecommerce_events_csv")
    return text
