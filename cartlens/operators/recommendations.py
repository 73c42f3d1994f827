"""Audits of what the recommender showed: prices per cohort, and what stood above the clicked products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import RIGHT_CLOSED_TIERS
from cartlens.operators.cohorts import with_tiers

MAX_RANK = 200


def distinct_recommendations(recommendations: DataFrame) -> DataFrame:
    """One row per ``rec_id``, however often it was delivered."""
    others = [c for c in recommendations.columns if c != "rec_id"]
    return recommendations.groupBy("rec_id").agg(F.min(F.struct(*others)).alias("r")).select("rec_id", "r.*")


def recommended_prices(recommendations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each recommendation with ``price``, the base price listed last at its time; NULL if nothing was listed yet."""
    # A product has few listings, so a recommendation meets few candidates.
    listings = catalogue.select("product_id", "listed_at", "base_price")
    in_force = F.max(F.when(F.col("listed_at") <= F.col("rec_timestamp"), F.struct("listed_at", "base_price")))
    return recommendations.join(listings, "product_id", "left").groupBy(*recommendations.columns).agg(
        in_force["base_price"].alias("price"))


def recommended_price_exposure(recommendations: DataFrame, catalogue: DataFrame, events: DataFrame,
                               location: DataFrame) -> DataFrame:
    """Per model version and minority tier: prices of recommended products, and how many were later viewed and bought."""
    recs = distinct_recommendations(recommendations).select(
        "rec_id", "user_id", "product_id", "model_version_id", "rec_timestamp")
    # An event follows a recommendation if the last such event of its user and product does.
    last = events.where(F.col("event_type").isin("view", "purchase")).groupBy("user_id", "product_id").agg(
        *[F.max(F.when(F.col("event_type") == kind, F.col("event_time"))).alias(f"_{kind}") for kind in ("view", "purchase")])
    followed = recommended_prices(recs, catalogue).join(last, ["user_id", "product_id"], "left")
    tiered = with_tiers(followed.join(location.select("user_id", "pct_minority"), "user_id"))
    found = tiered.groupBy("model_version_id", "tier").agg(
        F.count(F.lit(1)).alias("n_recs"), F.avg("price").alias("mean_price"),
        F.count_if(F.col("_view") > F.col("rec_timestamp")).alias("n_viewed"),
        F.count_if(F.col("_purchase") > F.col("rec_timestamp")).alias("n_bought"))
    low = F.max(F.when(F.col("tier") == RIGHT_CLOSED_TIERS[0][0], F.col("mean_price"))).over(
        Window.partitionBy("model_version_id"))
    return found.select("model_version_id", "tier", "n_recs", "mean_price",
                        F.when(low != 0, F.col("mean_price") / low).alias("price_vs_low"), "n_viewed", "n_bought")


def ranked_above_clicks(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """For each recommendation that was clicked, the products ranked above it in its session by then, in rank order."""
    session = F.lower(F.trim("session_uuid"))
    recs = distinct_recommendations(recommendations).where(F.col("rank").between(1, MAX_RANK)).withColumn("session_uuid", session)
    views = events.where("event_type = 'view'").select(
        "user_id", F.lower(F.trim("user_session")).alias("session_uuid"), "product_id", "event_time")
    columns = ["rec_id", "model_version_id", "user_id", "session_uuid", "product_id", "rank"]
    clicked = recs.join(views, ["user_id", "session_uuid", "product_id"]).where("event_time >= rec_timestamp") \
        .groupBy(*columns).agg(F.min("event_time").alias("clicked_at"))
    shown = recs.select("user_id", "session_uuid", F.struct(
        F.col("rank"), F.col("rec_id"), F.col("product_id"), F.col("rec_timestamp")).alias("other"))
    above = (F.col("other.rank") < F.col("rank")) & (F.col("other.product_id") != F.col("product_id")) \
        & (F.col("other.rec_timestamp") <= F.col("clicked_at"))
    # A clicked recommendation stands in its own session, so the join keeps it even if nothing ranked above.
    return clicked.join(shown, ["user_id", "session_uuid"]).groupBy(*columns, "clicked_at").agg(
        F.array_sort(F.collect_list(F.when(above, F.col("other")))).alias("_above")).select(
        *columns, "clicked_at", F.col("_above.product_id").alias("above"))
