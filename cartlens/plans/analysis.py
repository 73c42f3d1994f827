"""Exploratory analysis jobs: summaries, funnels, price exposure and disparate impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import AS_OF
from cartlens.functions.timecols import ts_literal
from cartlens.operators import disparity, exposure, fairness, funnel, profile, profile_history, rollup
from cartlens.operators.cohorts import tier_price_weights
from cartlens.operators.temporal import event_volume
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.streaming.sinks import BatchSink
from cartlens.workspace import new_run_dir


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_summary(read_events(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(read_events(spark, root), "ecommerce_events")


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(read_events(spark, root), "ecommerce_events", approximate=True)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(read_events(spark, root), "event_type")


def overall_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.overall_funnel(read_events(spark, root))


def user_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.user_funnel(read_events(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.session_funnel(read_events(spark, root))


def tier_funnel(spark: SparkSession, root: str) -> DataFrame:
    return fairness.tier_funnel(read_events(spark, root), read_user_location(spark, root))


def tier_conversion_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Per minority tier: funnel counts, rates and the high-to-low disparate impact."""
    return fairness.tier_funnel(read_events(spark, root), read_user_location(spark, root), with_di=True)


def disparate_impact_tiers(spark: SparkSession, root: str) -> DataFrame:
    return fairness.disparate_impact_tiers(read_events(spark, root), read_user_location(spark, root))


def disparate_impact_split(spark: SparkSession, root: str) -> DataFrame:
    return fairness.disparate_impact_split(read_events(spark, root), read_user_location(spark, root))


def _tier_weights(spark: SparkSession, root: str) -> DataFrame:
    """Viewed prices per tier, stored: the quantile searches read this small table several times."""
    path = f"{new_run_dir(spark, 'tier_prices')}/weights"
    tier_price_weights(read_events(spark, root), read_user_location(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def _named_tier_weights(spark: SparkSession, root: str) -> DataFrame:
    """Tier weights with tiers named low, mid and high, without their ranges."""
    return _tier_weights(spark, root).withColumn("tier", F.substring_index("tier", "(", 1))


def price_exposure_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return exposure.price_exposure(_tier_weights(spark, root))


def trim_prices_by_quantile(spark: SparkSession, root: str) -> DataFrame:
    return exposure.trim_by_quantile(_named_tier_weights(spark, root))


def price_density_histogram(spark: SparkSession, root: str) -> DataFrame:
    return exposure.density_histogram(_named_tier_weights(spark, root), bins=60, tiers=("low", "high"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return exposure.weighted_quantiles(_named_tier_weights(spark, root))


def price_exposure_ratio(spark: SparkSession, root: str) -> DataFrame:
    return fairness.price_exposure_ratio(read_events(spark, root), read_user_location(spark, root))


def exposure_kl_divergence(spark: SparkSession, root: str) -> DataFrame:
    return fairness.exposure_kl(read_events(spark, root), read_user_location(spark, root))


def equal_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return fairness.equal_opportunity(read_events(spark, root), read_table(spark, root, "recommendations"),
                                      read_user_location(spark, root))


def daily_event_volume(spark: SparkSession, root: str) -> DataFrame:
    return event_volume(read_events(spark, root), grain="day")


def hourly_event_volume(spark: SparkSession, root: str) -> DataFrame:
    ev = read_events(spark, root).where(F.col("event_time") <= ts_literal(AS_OF))
    return event_volume(ev, grain="hour")


def category_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup.category_revenue(read_events(spark, root))


def add_to_profile(rows: DataFrame, store: str, batch_id: int) -> None:
    """Add newly landed ``rows`` to the profile kept in ``store``; adding a batch again replaces its earlier attempt."""
    sink = BatchSink(store)
    sink.write(profile_history.day_parts(rows), batch_id)
    sink.commit(rows.sparkSession, batch_id)


def read_profile(spark: SparkSession, store: str) -> DataFrame:
    """The history of all batches in ``store``."""
    return profile_history.profile_history(BatchSink(store).read(spark, profile_history.DAY_PARTS))


def column_profile_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Start a profile store with the event log and read its history; :func:`add_to_profile` takes what lands later."""
    store = f"{new_run_dir(spark, 'column_profile_history', out_dir)}/days"
    add_to_profile(read_events(spark, root), store, 0)
    return read_profile(spark, store)


def explain_disparity(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'explain_disparity')}/prices"
    disparity.price_counts(read_events(spark, root), read_user_location(spark, root)).write.parquet(path)
    return disparity.explain_disparity(spark.read.parquet(path))


def find_proxy_features(spark: SparkSession, root: str) -> DataFrame:
    return disparity.proxy_features(read_table(spark, root, "feature_snapshots"), read_table(spark, root, "recommendations"),
                                    read_user_location(spark, root))
