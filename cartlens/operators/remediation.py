"""Apply the remedies of the quality rules to an event log without losing a row.

Each event either stays, with attributes from the catalogue, or is set aside by the first step that removes it:
``rejected`` by the quarantine rules, ``repeated`` as a further copy of an idempotency hash, or ``debounced`` as a
repeat within a burst.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import AS_OF
from cartlens.functions.events import event_hash, normalized_session
from cartlens.functions.timecols import utc_unix_day
from cartlens.operators.cleanse import SURVIVOR_ORDER, seen_brands, product_brands, quarantine
from cartlens.operators.temporal import latest_by
from cartlens.schemas import EVENT_COLUMNS

BURST_GAP_SECONDS = 2.0
ASIDE_COLUMNS = [*EVENT_COLUMNS, "event_hash", "reason", "details"]
CLEAN_COLUMNS = ["event_hash", "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
                 "user_id", "user_session", "has_location"]


def rejected_rows(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Events that the quarantine rules reject, with the rules in ``details``."""
    rejected = quarantine(events, catalogue, as_of).where("status = 'rejected'")
    return rejected.select(*EVENT_COLUMNS, event_hash().alias("event_hash"), F.lit("rejected").alias("reason"), F.col("reasons").alias("details"))


def accepted_groups(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF, seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Accepted events, rows equal in every column as one with ``n_copies``, and which of them stay.

    One row per idempotency hash is ``chosen``. A chosen row is ``first`` unless another one of its user, product and
    type comes less than ``seconds`` before it; of those at the same time the one with the smallest hash comes first.
    All rows that these steps compare have one product, type and UTC day, so they are shuffled once. Events shortly
    before midnight are also compared with those of the next day.
    """
    accepted = quarantine(events, catalogue, as_of).where("status = 'accepted'").select(*EVENT_COLUMNS)
    micros, gap = F.unix_micros("event_time"), int(seconds * 1_000_000)
    days = F.sequence(utc_unix_day("event_time"), utc_unix_day(F.timestamp_micros(micros + gap)))
    dealt = accepted.withColumn("_day", F.explode(days)).repartition("product_id", "event_type", "_day")
    groups = dealt.groupBy(*EVENT_COLUMNS, "_day").agg(F.count(F.lit(1)).alias("n_copies")).withColumn("_hash", event_hash())
    rest = [c for c in EVENT_COLUMNS if c not in SURVIVOR_ORDER]
    in_hash = Window.partitionBy("product_id", "event_type", "_day", "_hash").orderBy(*SURVIVOR_ORDER, *rest)
    in_burst = Window.partitionBy("user_id", "product_id", "event_type", "_day", "chosen").orderBy("event_time", "_hash")
    marked = groups.withColumn("chosen", F.row_number().over(in_hash) == 1).withColumn(
        "first", F.coalesce(micros - F.lag(micros).over(in_burst) >= gap, F.lit(True)))
    return marked.where(F.col("_day") == utc_unix_day("event_time")).select(*EVENT_COLUMNS, "n_copies", "chosen", "first")


def survivors(groups: DataFrame) -> DataFrame:
    """One row per hash, and whether it is ``first`` in its burst of one user, product and type."""
    return groups.where("chosen").select(event_hash().alias("event_hash"), *EVENT_COLUMNS, "first")


def repeated_rows(groups: DataFrame) -> DataFrame:
    """Every accepted row but the survivor of its hash, copies one by one."""
    left = groups.withColumn("_left", F.col("n_copies") - F.col("chosen").cast("int")).where("_left > 0")
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_left"))).select(
        *EVENT_COLUMNS, event_hash().alias("event_hash"), F.lit("repeated").alias("reason"), F.array().cast("array<string>").alias("details"))


def debounced_rows(chosen: DataFrame) -> DataFrame:
    """Survivors that repeat an earlier event of their burst."""
    return chosen.where(~F.col("first")).select(
        *EVENT_COLUMNS, "event_hash", F.lit("debounced").alias("reason"), F.array().cast("array<string>").alias("details"))


def usual_codes(catalogue: DataFrame) -> DataFrame:
    """The code that catalogue rows give each category ID most often (ties: the smallest)."""
    counts = catalogue.where("category_id is not null and category_code is not null").groupBy("category_id", "category_code").agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("category_id").agg(F.min(F.struct(-F.col("_n"), "category_code"))["category_code"].alias("_usual_code"))


def with_masters(clean: DataFrame, events: DataFrame, catalogue: DataFrame, location: DataFrame, codes: DataFrame) -> DataFrame:
    """Take brand and category from the masters, normalise the session and flag events whose user has no location.

    A product outside the catalogue keeps its event's category ID. Codes come from the product's latest listing, else
    from its category ID by ``codes``, stored :func:`usual_codes`, else they are ``unmapped``. ``events`` is the whole
    log, which knows brands the catalogue lacks.
    """
    listing = latest_by(catalogue, ["product_id"], ["listed_at", "category_id", "category_code"]).select(
        "product_id", F.col("category_id").alias("_listed_id"), F.col("category_code").alias("_listed_code"), F.lit(True).alias("_listed"))
    brands = product_brands(seen_brands(events), catalogue).select("product_id", F.col("brand").alias("_brand"))
    # One row per product, so that a busy product meets the event log in one join.
    products = listing.join(brands, "product_id", "full")
    users = location.where("user_id is not null").select("user_id").distinct().withColumn("_located", F.lit(True))
    # What the masters replace and what follows from other columns isn't carried through the joins.
    joined = clean.select(*[c for c in EVENT_COLUMNS if c not in ("brand", "category_code")]).join(users, "user_id", "left") \
        .join(products, "product_id", "left").withColumn(
            "category_id", F.when(F.col("_listed"), F.col("_listed_id")).otherwise(F.col("category_id")))
    return joined.join(codes, "category_id", "left").withColumns({
        "event_hash": event_hash(), "category_code": F.coalesce("_listed_code", "_usual_code", F.lit("unmapped")), "brand": F.col("_brand"),
        "user_session": normalized_session(), "has_location": F.col("_located").isNotNull()}).select(*CLEAN_COLUMNS)


def codes_to_curate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Category codes of events that the catalogue doesn't know, with how many events and products have them."""
    known = catalogue.select("category_code").distinct()
    seen = events.where("category_code is not null").groupBy("category_code", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    return seen.join(known, "category_code", "left_anti").groupBy("category_code").agg(
        F.sum("_n").alias("n_events"), F.count("product_id").alias("n_products"))


@dataclass(frozen=True)
class RemediedLog:
    """The stored results of one run."""

    clean: DataFrame
    set_aside: DataFrame
    curation_queue: DataFrame
