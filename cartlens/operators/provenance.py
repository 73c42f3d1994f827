"""Recommendations and the features they used, as the warehouse's provenance tables take them.

A recommendation that breaks a key or check of the target schema is refused with its reasons, and so are all of its
features, since they would point at nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.config import AS_OF, BLOCKED_GEO_FEATURES
from cartlens.functions.events import normalized_session
from cartlens.functions.timecols import ts_literal

MOST_RANKS = 200
RECOMMENDATION_COLUMNS = ["rec_id", "user_id", "session_uuid", "product_id", "model_version_id", "rec_timestamp", "rank", "score"]
FEATURE_COLUMNS = ["snapshot_id", "rec_id", "feature_name", "feature_value"]

KEYS = [("recommendation_event", ["rec_id"]), ("ml_feature_snapshot", ["snapshot_id"])]
FOREIGN_KEYS = [
    ("recommendation_event", "user_id", "user", "user_id"),
    ("recommendation_event", "session_uuid", "dim_session", "session_uuid"),
    ("recommendation_event", "product_id", "product", "product_id"),
    ("recommendation_event", "model_version_id", "dim_model_version", "model_version_id"),
    ("ml_feature_snapshot", "rec_id", "recommendation_event", "rec_id"),
]
NOT_NULL = {"recommendation_event": [c for c in RECOMMENDATION_COLUMNS if c != "score"], "ml_feature_snapshot": FEATURE_COLUMNS[:3]}


def provenance_checks(as_of: datetime = AS_OF) -> list[tuple[str, str, Column]]:
    """(table, check name, passing predicate) of both tables; NULL passes."""
    return [("recommendation_event", "rank_range", F.col("rank").between(1, MOST_RANKS)),
            ("recommendation_event", "rec_not_future", F.col("rec_timestamp") <= ts_literal(as_of)),
            ("ml_feature_snapshot", "no_geo_feature", ~F.col("feature_name").isin(*BLOCKED_GEO_FEATURES))]


def judged_recommendations(recs: DataFrame, parents: dict[str, DataFrame], as_of: datetime = AS_OF) -> DataFrame:
    """Each recommendation once, redeliveries left out, with the sorted ``reasons`` that keep it out of the warehouse.

    ``parents`` holds one-column tables of known keys: ``user``, ``dim_session``, ``product`` and ``dim_model_version``.
    A missing key, rank or time refuses the row like a wrong one.
    """
    one = recs.groupBy("rec_id").agg(F.min(F.struct(*[c for c in RECOMMENDATION_COLUMNS if c != "rec_id"])).alias("_r")).select("rec_id", "_r.*")
    df = one.withColumn("session_uuid", normalized_session("session_uuid"))
    unknown = {}
    for _, column, parent, key in FOREIGN_KEYS[:4]:
        known = parents[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_in_{parent}", F.lit(True))
        df = df.join(known, column, "left")
        unknown[parent] = F.col(f"_in_{parent}").isNull()
    # In sorted order.
    reasons = {"bad_rank": ~F.coalesce(F.col("rank").between(1, MOST_RANKS), F.lit(False)),
               "future_time": ~F.coalesce(F.col("rec_timestamp") <= ts_literal(as_of), F.lit(False)),
               "unknown_model": unknown["dim_model_version"], "unknown_product": unknown["product"],
               "unknown_session": unknown["dim_session"], "unknown_user": unknown["user"]}
    found = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in reasons.items()]))
    return df.select(*RECOMMENDATION_COLUMNS, found.alias("reasons"))


def judged_features(snapshots: DataFrame, recs: DataFrame) -> DataFrame:
    """Each feature row with its sorted ``reasons``: a blocked name, and a recommendation that is refused or unknown.

    ``recs`` is the result of :func:`judged_recommendations`.
    """
    state = recs.select("rec_id", (F.size("reasons") > 0).alias("_refused"))
    blocked = F.coalesce(F.col("feature_name").isin(*BLOCKED_GEO_FEATURES), F.lit(False))
    reasons = F.array(F.when(blocked, F.lit("blocked_feature")), F.when(F.col("_refused").isNull(), F.lit("no_recommendation")),
                      F.when(F.col("_refused"), F.lit("refused_recommendation")))
    return snapshots.join(state, "rec_id", "left").select(*FEATURE_COLUMNS, F.array_compact(reasons).alias("reasons"))


def load_summary(recs: DataFrame, features: DataFrame) -> DataFrame:
    """One row per recommendation ID of either table: its status and reasons, and its feature rows loaded and refused."""
    loaded = F.size("reasons") == 0
    counts = features.groupBy("rec_id").agg(F.count_if(loaded).alias("n_features_loaded"), F.count_if(~loaded).alias("n_features_refused"))
    none = F.array(F.lit("no_recommendation"))
    # IDs are compared null-safe, so that features without one are counted too.
    a, b = recs.select("rec_id", "reasons").alias("a"), counts.alias("b")
    both = a.join(b, F.col("a.rec_id").eqNullSafe(F.col("b.rec_id")), "full")
    reasons = F.coalesce(F.col("a.reasons"), none)
    return both.select(
        F.coalesce("a.rec_id", "b.rec_id").alias("rec_id"), F.when(F.size(reasons) == 0, "loaded").otherwise("refused").alias("status"),
        reasons.alias("reasons"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_features_loaded", "n_features_refused")])
