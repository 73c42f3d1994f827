"""The four fairness metrics of every model version and week, computed together.

``served`` tables hold events attributed to the model version that served them, with ``price_at_event``. Events are
summed per user and price before they meet the location overlay, so a busy user is a few rows in every join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import AS_OF, METRIC_THRESHOLDS, SPLIT_GROUP_HIGH, SPLIT_GROUP_LOW
from cartlens.functions.cohorts import is_high_split
from cartlens.functions.timecols import ts_literal, utc_week_start
from cartlens.operators.fairness import weekly_disparate_impact

GROUP = ["model_version_id", "week_start"]
# Metrics for which more is better; the others must stay small.
AT_LEAST = ("disparate_impact_v2p", "equal_opportunity")
PRICE_BINS = 20


def _sum(of: str, high: bool) -> F.Column:
    return F.sum(F.when(F.col("high") if high else ~F.col("high"), F.col(of)))


def _weekly(served: DataFrame) -> DataFrame:
    return served.where("model_version_id is not null").withColumn("week_start", utc_week_start("event_time"))


def _with_groups(per_user: DataFrame, location: DataFrame) -> DataFrame:
    overlay = location.where("user_id is not null").select("user_id", is_high_split().alias("high"))
    return per_user.join(overlay, "user_id")


def viewed_prices(served: DataFrame, location: DataFrame) -> DataFrame:
    """Views per version, week, side of the minority split and price in cents, each overlay row of a user counted."""
    cents = (F.col("price_at_event") * 100).cast("long").alias("cents")
    views = _weekly(served).where("event_type_code = 'view' and price_at_event is not null").groupBy("user_id", *GROUP, cents).agg(
        F.count(F.lit(1)).alias("n"))
    return _with_groups(views, location).groupBy(*GROUP, "high", "cents").agg(F.sum("n").alias("n"))


def price_ratios(prices: DataFrame) -> DataFrame:
    """Mean viewed price above the split over that below it."""
    total = prices.withColumn("paid", F.col("cents") * F.col("n")).groupBy(*GROUP).agg(*[
        _sum(of, high).alias(f"{of}_{side}") for of in ("paid", "n") for side, high in (("a", True), ("b", False))])
    return total.select(*GROUP, F.try_divide(F.try_divide("paid_a", "n_a"), F.try_divide("paid_b", "n_b")).alias("price_exposure_ratio"))


def price_divergences(prices: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Divergence of the viewed-price histogram above the split from that below it, smoothed by one view per bin.

    Every version and week has bins of equal width over its own positive prices. Whole cents put a price on an edge
    into its bin exactly.
    """
    positive = prices.where("cents > 0")
    spans = positive.groupBy(*GROUP).agg(F.min("cents").alias("low"), F.max("cents").alias("top"), *[
        F.coalesce(_sum("n", high), F.lit(0)).alias(f"n_{side}") for side, high in (("a", True), ("b", False))])
    place = F.expr(f"coalesce(try_divide((cents - low) * {bins}, top - low), 0)").cast("double")
    whole = F.floor(place).cast("int")
    # The quotient of whole numbers can round up to the next edge, never past it.
    exact = F.when(whole * (F.col("top") - F.col("low")) > (F.col("cents") - F.col("low")) * bins, whole - 1).otherwise(whole)
    binned = positive.join(spans, GROUP).withColumn("bin", F.least(exact, F.lit(bins - 1)))
    counts = binned.groupBy(*GROUP, "bin", "n_a", "n_b").agg(*[
        F.coalesce(_sum("n", high), F.lit(0)).alias(side) for side, high in (("a", True), ("b", False))])
    p, q = ((F.col(side) + 1) / (F.col(f"n_{side}") + bins) for side in ("a", "b"))
    empty_p, empty_q = (1 / (F.col(f"n_{side}") + bins) for side in ("a", "b"))
    found = counts.groupBy(*GROUP, "n_a", "n_b").agg(F.sum(p * F.log(p / q)).alias("kl"), F.count(F.lit(1)).alias("filled"))
    kl = F.col("kl") + (bins - F.col("filled")) * empty_p * F.log(empty_p / empty_q)
    return found.select(*GROUP, F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), kl).alias("exposure_kl_div"))


def weekly_equal_opportunity(served: DataFrame, recs: DataFrame, location: DataFrame) -> DataFrame:
    """Share of bought (user, product) pairs that the version had recommended before, above the split over below it."""
    pair = ["user_id", "product_id", "model_version_id"]
    bought = _weekly(served).where("event_type_code = 'purchase'").groupBy(*pair, "week_start").agg(F.min("event_time").alias("bought_at"))
    first = recs.groupBy(*pair).agg(F.min("rec_timestamp").alias("recommended_at"))
    known = F.coalesce(F.col("recommended_at") < F.col("bought_at"), F.lit(False))
    per_user = bought.join(first, pair, "left").groupBy("user_id", *GROUP).agg(F.count(F.lit(1)).alias("n"), F.count_if(known).alias("hit"))
    total = _with_groups(per_user, location).groupBy(*GROUP).agg(*[
        _sum(of, high).alias(f"{of}_{side}") for of in ("hit", "n") for side, high in (("a", True), ("b", False))])
    return total.select(*GROUP, F.try_divide(F.try_divide("hit_a", "n_a"), F.try_divide("hit_b", "n_b")).alias("equal_opportunity"))


def fairness_metrics(served: DataFrame, recs: DataFrame, location: DataFrame, thresholds: dict[str, float] = METRIC_THRESHOLDS) -> DataFrame:
    """One row per version, week and metric with a value, against the metric's threshold."""
    prices = viewed_prices(served, location)
    wide = weekly_disparate_impact(served, location).select(*GROUP, F.col("di").alias("disparate_impact_v2p"))
    for other in (price_divergences(prices), price_ratios(prices), weekly_equal_opportunity(served, recs, location)):
        wide = wide.join(other, GROUP, "full")
    long = wide.unpivot(GROUP, sorted(thresholds), "metric_type", "metric_value").where("metric_value is not null")
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("metric_type")]
    passed = F.when(F.col("metric_type").isin(*AT_LEAST), F.col("metric_value") >= limit).otherwise(F.col("metric_value") <= limit)
    return long.select(*GROUP, "metric_type", F.lit(SPLIT_GROUP_HIGH).alias("group_a"), F.lit(SPLIT_GROUP_LOW).alias("group_b"),
                       "metric_value", limit.alias("threshold"), passed.alias("passed"))


def missing_metrics(metrics: DataFrame, versions: DataFrame, as_of: datetime = AS_OF, thresholds: dict[str, float] = METRIC_THRESHOLDS) -> DataFrame:
    """Every metric without a row, for each week in which a version was live or has other metrics."""
    end = F.least(F.coalesce("retired_at", ts_literal(as_of)), ts_literal(as_of))
    live = versions.where(F.col("deployed_at") < end).select("model_version_id", F.explode(F.sequence(
        utc_week_start("deployed_at"), utc_week_start(end - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    weeks = live.union(metrics.select(*GROUP)).distinct()
    expected = weeks.withColumn("metric_type", F.explode(F.array(*[F.lit(name) for name in sorted(thresholds)])))
    return expected.join(metrics.select(*GROUP, "metric_type"), [*GROUP, "metric_type"], "left_anti")
