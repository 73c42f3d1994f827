"""Idempotent micro-batch sinks.

Each micro-batch writes to ``<path>/batch_id=<id>`` with overwrite, so a replayed batch
replaces its own earlier attempt instead of adding to it, and records a commit marker
(with its counts) under ``<path>/_commits``. Readers only see committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartlens.functions.timecols import utc_date


class BatchSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        # Hashes and sessions are random hex digits, which the default codec leaves as they are.
        w = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{self.path}/batch_id={batch_id}")

    def commit(self, spark: SparkSession, batch_id: int, **stats: int) -> None:
        row = {"batch_id_value": int(batch_id), **{k: int(v) for k, v in stats.items()}}
        spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(
            f"{self.path}/_commits/batch_id={batch_id}")

    def commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.json(f"{self.path}/_commits").drop("batch_id")
        except Exception as e:  # the folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def last_commit(self, spark: SparkSession) -> int | None:
        """The highest committed batch ID."""
        commits = self.commits(spark)
        return None if commits is None else commits.agg(F.max("batch_id_value")).first()[0]

    def read(self, spark: SparkSession, schema: StructType, exclude: int | None = None,
             after: int | None = None) -> DataFrame:
        """Rows of committed batches, with ``batch_id``; without batch ``exclude`` and only those ``after`` one, if given."""
        full = StructType([*schema.fields, StructField("batch_id", LongType())])
        commits = self.commits(spark)
        if commits is None:
            return spark.createDataFrame([], full)
        rows = spark.read.schema(full).parquet(self.path)
        rows = rows if exclude is None else rows.where(F.col("batch_id") != exclude)
        rows = rows if after is None else rows.where(F.col("batch_id") > after)
        return rows.join(commits.select(F.col("batch_id_value").alias("batch_id")), "batch_id", "left_semi")


def new_hashes(spark: SparkSession, rows: DataFrame, sink: BatchSink, schema: StructType, batch_id: int, batch: DataFrame) -> DataFrame:
    """Rows whose hash no other committed batch holds; only the event dates of ``batch`` are read.

    ``rows`` come from ``batch``, whose dates are known without grouping its events first.
    """
    dated = rows.withColumn("event_date", utc_date("event_time"))
    dates = [r[0] for r in batch.where("event_time is not null").select(utc_date("event_time")).distinct().collect()]
    stored = sink.read(spark, schema, exclude=batch_id).where(F.col("event_date").isin(dates)).select("event_hash")
    return dated.join(stored, "event_hash", "left_anti")
