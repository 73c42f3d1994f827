"""Per-user pre-aggregation and the user-to-ZIP overlay join.

Cohort metrics join events to the overlay on ``user_id``. Events are first reduced to one
row per user (or per user and price) with map-side partial aggregation, so a hot account
holding a large share of rows becomes a handful of rows before any shuffle, and the join
runs between two user-sized inputs. The overlay join is inner and keeps fan-out: a user
with k overlay rows counts k times; a NULL user never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.cohorts import tier_label, tier_order
from cartlens.operators.funnel import type_counts
from cartlens.operators.profile import select_events


def per_user_counts(events: DataFrame) -> DataFrame:
    """user_id, n_rows and the view/cart/purchase counts of every non-NULL user."""
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), *type_counts()))


def attach_overlay(per_user: DataFrame, location: DataFrame, on_duplicate: str = "fanout") -> DataFrame:
    """Inner join of user-level rows to the user's overlay rows.

    ``fanout`` (default) keeps every overlay row of a user, so a user with k rows counts k
    times; ``dedupe`` keeps one row per user (the smallest share, then ZIP); ``error``
    raises when any user has more than one overlay row.
    """
    overlay = location.where(F.col("user_id").isNotNull())
    if on_duplicate == "dedupe":
        overlay = overlay.groupBy("user_id").agg(
            F.min(F.struct("pct_minority", "zip"))["pct_minority"].alias("pct_minority"))
    elif on_duplicate == "error":
        repeated = overlay.groupBy("user_id").count().where("count > 1").limit(1).count()
        if repeated:
            raise ValueError("the overlay holds more than one row for some users")
    elif on_duplicate != "fanout":
        raise ValueError(f"on_duplicate must be fanout, dedupe or error, not {on_duplicate!r}")
    return per_user.join(overlay.select("user_id", "pct_minority"), "user_id", "inner")


def with_tiers(df: DataFrame, share: str = "pct_minority") -> DataFrame:
    """Add right-closed tier label and order; rows outside every tier are dropped."""
    return (df.withColumn("tier", tier_label(share)).withColumn("tier_order", tier_order(share))
            .where(F.col("tier").isNotNull()))


def view_price_weights(events: DataFrame, location: DataFrame, share: str = "pct_minority") -> DataFrame:
    """Views as (user, price, weight) rows joined to the overlay: user_id, price, weight, share.

    Views are grouped by user and price before the join, so the join and every later
    per-cohort aggregate see one row per distinct viewed price of a user.
    """
    views = (select_events(events, types=["view"], required=["user_id"])
             .groupBy("user_id", "price").agg(F.count(F.lit(1)).alias("weight")))
    overlay = location.where(F.col("user_id").isNotNull()).select("user_id", share)
    return views.join(overlay, "user_id", "inner")


def tier_price_weights(events: DataFrame, location: DataFrame) -> DataFrame:
    """tier, tier_order, price, weight: viewed prices per right-closed tier with multiplicity."""
    return (with_tiers(view_price_weights(events, location))
            .groupBy("tier", "tier_order", "price").agg(F.sum("weight").alias("weight")))
