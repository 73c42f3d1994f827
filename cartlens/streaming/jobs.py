"""Streaming jobs over a landing folder of event files, processed in file-name order.

Every job reads the folder with the declared event schema, tags rows with their arrival
position (file name and row index) and writes through :class:`BatchSink`, so a restart
from the checkpoint neither loses nor repeats rows and a replayed micro-batch is written
once. Rows with no time or a time beyond the cut-off plus tolerance are set aside. No job
has a watermark: rows count however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType,
)

from cartlens.config import AS_OF, FUTURE_TOLERANCE_SECONDS
from cartlens.functions.events import event_hash
from cartlens.functions.timecols import ts_literal, utc_date
from cartlens.operators.cleanse import quarantine, tag_quarantine
from cartlens.operators.warehouse import session_rows
from cartlens.schemas import ECOMMERCE_EVENTS, EVENT_COLUMNS
from cartlens.streaming.bursts import join_days, merge_bursts
from cartlens.streaming.sinks import BatchSink, new_hashes

ARRIVAL = ["_arrival_file", "_arrival_row"]


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of event rows with their arrival position."""
    s = (spark.readStream.schema(ECOMMERCE_EVENTS).option("maxFilesPerTrigger", max_files_per_trigger)
         .parquet(landing))
    return s.select(*EVENT_COLUMNS, F.col("_metadata.file_path").alias("_arrival_file"),
                    F.col("_metadata.row_index").alias("_arrival_row"))


def in_time(as_of: datetime = AS_OF) -> F.Column:
    return F.col("event_time").isNotNull() & (F.col("event_time") <= ts_literal(as_of, FUTURE_TOLERANCE_SECONDS))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- quarantine
def stream_quarantine(spark: SparkSession, landing: str, catalogue: DataFrame, out: str, checkpoint: str,
                      max_files_per_trigger: int = 1) -> None:
    accepted, rejected = BatchSink(f"{out}/accepted"), BatchSink(f"{out}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = quarantine(batch.select(*EVENT_COLUMNS), catalogue).persist()
        accepted.write(tagged.where(F.col("status") == "accepted"), batch_id)
        rejected.write(tagged.where(F.col("status") == "rejected"), batch_id)
        n_acc = tagged.where(F.col("status") == "accepted").count()
        n_rej = tagged.where(F.col("status") == "rejected").count()
        accepted.commit(spark, batch_id, n_rows=n_acc)
        rejected.commit(spark, batch_id, n_rows=n_rej)
        tagged.unpersist()

    _run(event_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)


def quarantine_result(spark: SparkSession, out: str) -> DataFrame:
    schema = quarantine(spark.createDataFrame([], ECOMMERCE_EVENTS),
                        spark.createDataFrame([], "product_id bigint, base_price double")).schema
    both = BatchSink(f"{out}/accepted").read(spark, schema).unionByName(
        BatchSink(f"{out}/quarantine").read(spark, schema))
    return both.select(*EVENT_COLUMNS, "status", "reasons")


# ---------------------------------------------------------------- first arrival per hash
def first_arrivals(batch: DataFrame) -> DataFrame:
    """Within one micro-batch, the first-arriving row of every event hash."""
    hashed = batch.withColumn("event_hash", event_hash())
    best = hashed.groupBy("event_hash").agg(F.min(F.struct(*ARRIVAL, *EVENT_COLUMNS)).alias("s"))
    return best.select("event_hash", *[F.col(f"s.{c}").alias(c) for c in EVENT_COLUMNS])


DEDUP_SCHEMA = StructType([*ECOMMERCE_EVENTS.fields, StructField("event_hash", StringType()),
                           StructField("event_date", DateType())])


def stream_deduplicate(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int = 1, as_of: datetime = AS_OF) -> None:
    events, aside = BatchSink(f"{out}/events"), BatchSink(f"{out}/set_aside")

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        aside.write(b.where(~in_time(as_of)).select(*EVENT_COLUMNS), batch_id)
        fresh = new_hashes(spark, first_arrivals(b.where(in_time(as_of))), events, DEDUP_SCHEMA, batch_id, b)
        events.write(fresh.select(*[f.name for f in DEDUP_SCHEMA.fields]), batch_id, partition_by="event_date")
        aside.commit(spark, batch_id)
        events.commit(spark, batch_id)
        b.unpersist()

    _run(event_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)


def deduplicate_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchSink(f"{out}/events").read(spark, DEDUP_SCHEMA).select("event_hash", *EVENT_COLUMNS)


# ---------------------------------------------------------------- ingest into the fact
FACT_SCHEMA = StructType([
    StructField("event_hash", StringType()), StructField("event_time", TimestampType()),
    StructField("event_type_code", StringType()), StructField("user_id", LongType()),
    StructField("session_uuid", StringType()), StructField("product_id", LongType()),
    StructField("price_at_event", DecimalType(12, 2)), StructField("event_date", DateType()),
])


def stream_ingest(spark: SparkSession, landing: str, catalogue: DataFrame, out: str, checkpoint: str,
                  max_files_per_trigger: int = 1, as_of: datetime = AS_OF) -> None:
    """Quarantine bad rows, drop redeliveries and append new hashes to the fact table."""
    fact, rejected = BatchSink(f"{out}/fact_event"), BatchSink(f"{out}/event_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        tagged = tag_quarantine(b, catalogue, as_of)
        rej = tagged.where(F.col("status") == "rejected").select(*EVENT_COLUMNS, "reasons")
        rejected.write(rej, batch_id)
        acc = tagged.where(F.col("status") == "accepted")
        fresh = new_hashes(spark, first_arrivals(acc), fact, FACT_SCHEMA, batch_id, b)
        rows = fresh.select("event_hash", "event_time", F.col("event_type").alias("event_type_code"), "user_id",
                            F.lower(F.trim("user_session")).alias("session_uuid"), "product_id",
                            F.col("price").cast("decimal(12,2)").alias("price_at_event"), "event_date")
        fact.write(rows, batch_id, partition_by="event_date")
        n_new = spark.read.parquet(f"{fact.path}/batch_id={batch_id}").count()
        n_rejected = spark.read.parquet(f"{rejected.path}/batch_id={batch_id}").count()
        fact.commit(spark, batch_id, n_accepted=b.count() - n_rejected, n_new=n_new)
        rejected.commit(spark, batch_id, n_rejected=n_rejected)
        b.unpersist()

    _run(event_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    fact = BatchSink(f"{out}/fact_event").commits(spark)
    rej = BatchSink(f"{out}/event_quarantine").commits(spark)
    n_acc = 0 if fact is None else fact.agg(F.sum("n_accepted")).first()[0] or 0
    n_new = 0 if fact is None else fact.agg(F.sum("n_new")).first()[0] or 0
    n_rej = 0 if rej is None else rej.agg(F.sum("n_rejected")).first()[0] or 0
    return spark.createDataFrame([("accepted", n_new), ("duplicate", n_acc - n_new), ("rejected", n_rej)],
                                 "outcome string, n_rows bigint")


def ingest_fact(spark: SparkSession, out: str) -> DataFrame:
    return BatchSink(f"{out}/fact_event").read(spark, FACT_SCHEMA)


# ---------------------------------------------------------------- tables kept current
@dataclass
class RunningTable:
    """A stored table that follows a stream, made of summaries that add up.

    ``summarise`` turns every event into a row of the table, and ``merge`` brings together rows of the
    same keys, in any order and grouping. So no event is too late, however old it is, and no state is
    kept between batches. Every micro-batch stores its merged rows; at the end of a run they are merged
    into a new version of the table. Earlier versions stay for those who still read them.
    """

    path: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        self.batches, self.versions = BatchSink(f"{self.path}/batches"), BatchSink(f"{self.path}/versions")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with all committed batches, also while the stream runs."""
        schema = self.summarise(spark.createDataFrame([], ECOMMERCE_EVENTS)).schema
        merged = self.versions.last_commit(spark)
        stored = self.versions.read(spark, schema, after=None if merged is None else merged - 1)
        return self.merge(stored.unionByName(self.batches.read(spark, schema, after=merged)).drop("batch_id"))

    def follow(self, spark: SparkSession, landing: str, checkpoint: str, max_files_per_trigger: int) -> None:
        """Add all files that landed since the last run."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.batches.write(self.merge(self.summarise(batch)), batch_id)
            self.batches.commit(spark, batch_id)

        _run(event_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)
        last = self.batches.last_commit(spark)
        if last != self.versions.last_commit(spark):
            self.versions.write(self.read(spark), last)
            self.versions.commit(spark, last)


# ---------------------------------------------------------------- event types
def _event_types(out: str) -> RunningTable:
    return RunningTable(
        f"{out}/event_types",
        lambda events: events.where("event_type is not null").select("event_type", F.lit(1).cast("long").alias("n")),
        lambda counts: counts.groupBy("event_type").agg(F.sum("n").alias("n")))


def stream_event_type_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             max_files_per_trigger: int = 1) -> None:
    """Keep the frequency of each event type current, events without a valid time included."""
    _event_types(out).follow(spark, landing, checkpoint, max_files_per_trigger)


def event_type_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return _event_types(out).read(spark)


# ---------------------------------------------------------------- bursts of repeated events
BURST_KEYS = ["user_id", "product_id", "event_type"]


def _single_events(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Every event as a burst of its own."""
    named = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_type").isNotNull()
    return events.where(in_time(as_of) & named).select(
        *BURST_KEYS, utc_date("event_time").alias("day"), F.col("event_time").alias("burst_start"),
        F.col("event_time").alias("burst_end"), F.lit(1).cast("long").alias("n_events"))


def _bursts(out: str, as_of: datetime = AS_OF) -> RunningTable:
    return RunningTable(f"{out}/bursts", lambda events: _single_events(events, as_of),
                        lambda bursts: merge_bursts(bursts, BURST_KEYS))


def stream_debounce(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    max_files_per_trigger: int = 1, as_of: datetime = AS_OF) -> None:
    """Keep the bursts per (user, product, type) and UTC day current."""
    _bursts(out, as_of).follow(spark, landing, checkpoint, max_files_per_trigger)


def debounce_result(spark: SparkSession, out: str) -> DataFrame:
    """All bursts, those that go on past midnight in one piece."""
    return join_days(_bursts(out).read(spark), BURST_KEYS)


# ---------------------------------------------------------------- daily volume
def _days(out: str, as_of: datetime = AS_OF) -> RunningTable:
    return RunningTable(
        f"{out}/daily_volume",
        lambda events: events.where(in_time(as_of)).select(
            utc_date("event_time").alias("day"), F.lit(1).cast("long").alias("n_events")),
        lambda days: days.groupBy("day").agg(F.sum("n_events").alias("n_events")))


def stream_daily_volume(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int = 1, as_of: datetime = AS_OF) -> None:
    """Keep the number of events per UTC day current."""
    _days(out, as_of).follow(spark, landing, checkpoint, max_files_per_trigger)


def daily_volume_result(spark: SparkSession, out: str) -> DataFrame:
    return _days(out).read(spark)


# ---------------------------------------------------------------- session totals
def _single_sessions(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Every event as a session of its own, with the set of its users."""
    return session_rows(events, as_of).select(
        "session_uuid", "user_id", F.col("event_time").alias("started_at"), F.col("event_time").alias("last_event_at"),
        F.lit(1).cast("long").alias("n_events"), F.array("user_id").alias("users"))


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session; the user of its earliest event owns it, the smallest one if several tie."""
    return sessions.groupBy("session_uuid").agg(
        F.min(F.struct("started_at", "user_id"))["user_id"].alias("user_id"), F.min("started_at").alias("started_at"),
        F.max("last_event_at").alias("last_event_at"), F.sum("n_events").alias("n_events"),
        F.array_distinct(F.flatten(F.collect_set("users"))).alias("users"))


def _sessions(out: str, as_of: datetime = AS_OF) -> RunningTable:
    return RunningTable(f"{out}/sessions", lambda events: _single_sessions(events, as_of), _merge_sessions)


def stream_session_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int = 1, as_of: datetime = AS_OF) -> None:
    """Keep one row per session current: its owner, first and last time, events and users."""
    _sessions(out, as_of).follow(spark, landing, checkpoint, max_files_per_trigger)


def session_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return _sessions(out).read(spark).select(
        "session_uuid", "user_id", "started_at", "last_event_at", F.col("n_events").cast("int").alias("n_events"),
        F.size("users").alias("n_users"))
