"""Cleansing jobs: hashing, deduplication, quarantine, gap and burst analysis, backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import cleanse, temporal
from cartlens.schemas import EVENT_COLUMNS
from cartlens.sources.tables import read_events, read_table
from cartlens.workspace import new_run_dir


def hash_events(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.hash_events(read_events(spark, root))


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.deduplicate(read_events(spark, root))


def quarantine_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tag every row accepted or rejected with reasons; write the two sets apart.

    Rows are written once, partitioned by status, so accepted and rejected rows land in
    separate folders; the returned frame is the written table.
    """
    out = new_run_dir(spark, "quarantine_events", out_dir)
    tagged = cleanse.quarantine(read_events(spark, root), read_table(spark, root, "product_catalogue"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/events_by_status")
    written = spark.read.parquet(f"{out}/events_by_status")
    return written.select(*EVENT_COLUMNS, "status", "reasons")


def time_since_previous(spark: SparkSession, root: str) -> DataFrame:
    ev = read_events(spark, root).select("user_id", "product_id", "event_type", "event_time")
    return temporal.time_since_previous(ev)


def debounce_events(spark: SparkSession, root: str) -> DataFrame:
    return temporal.debounce(read_events(spark, root)).select(*EVENT_COLUMNS)


def backfill_category(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.backfill_category(read_events(spark, root))


def apply_product_master(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.apply_product_master(read_events(spark, root), read_table(spark, root, "product_catalogue"))


def check_against_lists(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.check_against_lists(read_events(spark, root), read_table(spark, root, "product_catalogue"))


def split_category_path(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.split_category_path(read_events(spark, root))
