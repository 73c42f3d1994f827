"""Audits of the recommender and of the places that its users live in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import recommendations, zips
from cartlens.sources import feeds
from cartlens.sources.tables import read_events, read_table, read_user_location


def recommended_price_exposure(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.recommended_price_exposure(
        read_table(spark, root, "recommendations"), read_table(spark, root, "product_catalogue"),
        read_events(spark, root), read_user_location(spark, root))


def ranked_above_clicks(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.ranked_above_clicks(read_table(spark, root, "recommendations"), read_events(spark, root))


def build_zip_profile(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "feed_payloads")
    return zips.build_zip_profile(read_user_location(spark, root), read_events(spark, root), feeds.flatten_census(payloads),
                                  feeds.flatten_zip_county(payloads), feeds.flatten_complaints(payloads))
