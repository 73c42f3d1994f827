"""What became of products that were put into a cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.timecols import utc_unix_day

KEYS = ("user_id", "product_id")


def cart_outcomes(facts: DataFrame) -> DataFrame:
    """Each ``cart`` fact with the user's next purchase or removal of that product, in any session.

    At equal times a purchase wins; without either the outcome is ``abandoned``. Decisions are looked up inside
    (user, product, UTC day) buckets, so that a busy account is spread over many tasks; the first decision of each later
    day comes from one row per day.
    """
    day, kind = "_day", F.col("event_type_code")
    decision = F.when(kind.isin("purchase", "remove_from_cart"), F.struct(
        F.col("event_time").alias("decided_at"), F.when(kind == "purchase", 0).otherwise(1).alias("removed")))
    steps = facts.where(kind.isin("cart", "purchase", "remove_from_cart")).select(
        "event_hash", *KEYS, "event_time", "event_type_code", utc_unix_day("event_time").alias(day), decision.alias("_decision"))
    # Latest first, so that the rows before a cart event in the window are those after it in time.
    later = Window.partitionBy(*KEYS, day).orderBy(F.unix_micros("event_time").desc()).rangeBetween(Window.unboundedPreceding, -1)
    found = steps.withColumn("_same_day", F.min("_decision").over(later)).where(kind == "cart")
    later_days = Window.partitionBy(*KEYS).orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(*KEYS, day).agg(F.min("_decision").alias("_first")) \
        .select(*KEYS, day, F.min("_first").over(later_days).alias("_later_day"))
    decided = F.coalesce("_same_day", "_later_day")
    return found.join(days, [*KEYS, day], "left").select(
        "event_hash", *KEYS, F.col("event_time").alias("added_at"),
        F.when(decided.isNull(), "abandoned").when(decided["removed"] == 0, "bought").otherwise("removed").alias("outcome"),
        decided["decided_at"].alias("decided_at"))
