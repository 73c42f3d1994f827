"""Idempotent incremental loads of the event fact.

Each load is one batch with an ID. It accepts rows as the full fact build does, keeps one
row per hash within the batch, appends only hashes the stored fact does not hold yet and
records a commit marker with its counts and the largest event ID written. A batch whose
marker exists is skipped, so a rerun after a stop adds nothing; event IDs continue from
the largest committed one and never change once written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from cartlens.config import AS_OF
from cartlens.operators.warehouse import FACT_COLUMNS, accepted_hashed, fact_survivors, number_facts
from cartlens.streaming.sinks import BatchSink, new_hashes

FACT_TABLE_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("event_hash", StringType()),
    StructField("event_time", TimestampType()), StructField("event_type_code", StringType()),
    StructField("user_id", LongType()), StructField("session_uuid", StringType()),
    StructField("product_id", LongType()), StructField("price_at_event", DecimalType(12, 2)),
    StructField("event_date", DateType()),
])


def load_batch(spark: SparkSession, batch: DataFrame, catalogue: DataFrame, fact_path: str, batch_id: int,
               as_of: datetime = AS_OF) -> dict:
    """Append the batch's new hashes to the fact at ``fact_path``; returns the batch's counts."""
    sink = BatchSink(fact_path)
    commits = sink.commits(spark)
    if commits is not None and commits.where(F.col("batch_id_value") == batch_id).count() > 0:
        return {"batch_id": batch_id, "skipped": True, "n_new": 0}
    last_id = 0 if commits is None else (commits.agg(F.max("max_event_id")).first()[0] or 0)
    survivors = fact_survivors(accepted_hashed(batch, catalogue, as_of))
    fresh = new_hashes(spark, survivors, sink, FACT_TABLE_SCHEMA, batch_id, batch)
    sink.write(number_facts(fresh, start=last_id + 1), batch_id, partition_by="event_date")
    written = spark.read.parquet(f"{sink.path}/batch_id={batch_id}")
    n_new = written.count()
    max_id = written.agg(F.max("event_id")).first()[0] or last_id
    sink.commit(spark, batch_id, n_new=n_new, max_event_id=max_id)
    return {"batch_id": batch_id, "skipped": False, "n_new": n_new}


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The committed fact rows."""
    return BatchSink(fact_path).read(spark, FACT_TABLE_SCHEMA).select(*FACT_COLUMNS)
