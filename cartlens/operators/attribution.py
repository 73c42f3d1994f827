"""Enrich fact events: model version that served them, price in force, and demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import normalized_session
from cartlens.functions.timecols import utc_year
from cartlens.operators.temporal import interval_join


def latest_recommendation(facts: DataFrame, recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each fact with the latest recommendation at or before it of its user, product and session.

    Facts and recommendations are unioned and ordered inside each (user, product, session)
    key; a running ``last`` carries the latest recommendation forward (an as-of join
    without a join product). Columns ``keep`` of the facts are carried along.
    """
    keys = ["user_id", "product_id", "session_uuid"]
    ev = facts.select(*keys, "event_hash", "event_time", "event_type_code",
                      F.col("event_time").alias("_ts"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_rec_id"), F.lit(None).cast("bigint").alias("_mv"), *keep)
    rc = recs.select("user_id", "product_id", normalized_session("session_uuid").alias("session_uuid"),
                     F.lit(None).cast("string").alias("event_hash"), F.lit(None).cast("timestamp").alias("event_time"),
                     F.lit(None).cast("string").alias("event_type_code"), F.col("rec_timestamp").alias("_ts"),
                     F.lit(0).alias("_kind"), F.col("rec_id").alias("_rec_id"),
                     F.col("model_version_id").alias("_mv"))
    both = ev.unionByName(rc, allowMissingColumns=True).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    win = (Window.partitionBy(*keys).orderBy("_ts", "_kind", "_rec_id")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rec_struct = F.when(F.col("_kind") == 0, F.struct(F.col("_rec_id").alias("rec_id"), F.col("_mv").alias("mv")))
    carried = both.withColumn("_last", F.last(rec_struct, ignorenulls=True).over(win))
    return carried.where(F.col("_kind") == 1).select(
        "event_hash", "event_time", "user_id", "product_id", "event_type_code",
        F.col("_last.mv").alias("rec_model_version_id"), *keep)


def attribute_model_version(facts: DataFrame, recs: DataFrame, versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model version per fact: latest earlier recommendation, else the deployment live then; further columns ``keep`` stay."""
    matched = latest_recommendation(facts, recs, keep)
    live = versions.select("model_version_id", F.col("deployed_at").alias("valid_from"),
                           F.col("retired_at").alias("valid_to"))
    joined = interval_join(matched, live, [], "event_time", prefix="d_")
    rec = F.col("rec_model_version_id")
    return joined.select(
        "event_hash", "event_time", "user_id", "product_id", "event_type_code",
        F.coalesce(rec, F.col("d_model_version_id")).alias("model_version_id"),
        F.when(rec.isNotNull(), F.lit("recommendation"))
        .when(F.col("d_model_version_id").isNotNull(), F.lit("deployment")).alias("source"), *keep)


def price_as_of_event(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the history price valid at its time, mismatch and on-sale flags."""
    j = interval_join(facts.select("event_hash", "product_id", "event_time", "price_at_event"),
                      history, ["product_id"], "event_time", prefix="h_")
    hp, lp = F.col("h_price"), F.col("h_list_price")
    return j.select("event_hash", "product_id", "event_time", "price_at_event",
                    hp.alias("history_price"), lp.alias("list_price"),
                    (hp != F.col("price_at_event")).alias("price_mismatch"), (hp < lp).alias("on_sale"))


def event_with_demographics(facts: DataFrame, addresses: DataFrame, census: DataFrame) -> DataFrame:
    """Facts with the user's current ZIP and census values of that ZIP for the event's year."""
    current = addresses.where("is_current").select("user_id", "zip5")
    ref = (census.select(
        "zip5", F.col("year").cast("int").alias("_year"), "median_hh_income", "pct_black", "pct_hispanic",
        F.lit(True).alias("_matched")))
    j = (facts.join(current, "user_id", "left").withColumn("_year", utc_year("event_time"))
         .join(ref, ["zip5", "_year"], "left"))
    share = (F.coalesce(F.col("pct_black"), F.lit(0)) + F.coalesce(F.col("pct_hispanic"), F.lit(0)))
    return j.select("event_hash", "event_time", "event_type_code", "user_id", "product_id", "price_at_event",
                    "zip5", "median_hh_income", share.cast("decimal(6,2)").alias("pct_minority"),
                    F.coalesce(F.col("_matched"), F.lit(False)).alias("has_demographics"))


def recommendation_features(recs: DataFrame, snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct recommendation with its model version string and a name-to-value feature map.

    A feature name given twice keeps the value of the larger snapshot_id; NULL values
    stay NULL in the map; a recommendation without snapshots has an empty map.
    """
    distinct_recs = recs.dropDuplicates(["rec_id"])
    per_name = (snapshots.where(F.col("rec_id").isNotNull() & F.col("feature_name").isNotNull())
                .groupBy("rec_id", "feature_name")
                .agg(F.max_by("feature_value", "snapshot_id").alias("feature_value")))
    maps = per_name.groupBy("rec_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature_name", "feature_value")))).alias("features"))
    names = versions.select("model_version_id", "version_string")
    j = distinct_recs.join(maps, "rec_id", "left").join(names, "model_version_id", "left")
    features = F.coalesce(F.col("features"), F.create_map().cast("map<string,string>"))
    return j.select("rec_id", "user_id", "product_id", "model_version_id", "version_string", "rec_timestamp",
                    "rank", "score", features.alias("features"), F.size(features).cast("int").alias("n_features"))
