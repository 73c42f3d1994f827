"""Explanations of a disparate impact: prices that differ between groups, and features that stand in for location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.cohorts import is_high_split
from cartlens.operators.exposure import prices_at_ranks

_COUNTS = ("high_views", "high_purchases", "low_views", "low_purchases")


def price_counts(events: DataFrame, location: DataFrame) -> DataFrame:
    """Views and purchases of each positive price on both sides of the minority split; every overlay row of a user counts."""
    per_user = events.where("event_type in ('view', 'purchase') and price > 0 and user_id is not null") \
        .groupBy("user_id", "price").agg(F.count_if(F.col("event_type") == "view").alias("views"),
                                         F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    sides = location.select("user_id", is_high_split().alias("high"))
    return per_user.join(sides, "user_id").groupBy("price").agg(*[
        F.sum(F.when(F.col("high") if side == "high" else ~F.col("high"), F.col(of)).otherwise(0)).alias(f"{side}_{of}")
        for side in ("high", "low") for of in ("views", "purchases")])


def explain_disparity(prices: DataFrame, bands: int = 10) -> DataFrame:
    """The disparate impact as it is and at equal prices, with the counts of each price band.

    ``prices`` comes from :func:`price_counts` and is read several times; store it if it is costly. The bands hold equal
    shares of all views, and a price is never split. ``di_same_prices`` gives the group below the split, band by band, the
    purchases per view of the group above it, over the bands that both groups view.
    """
    views = prices.select(F.lit("all").alias("tier"), "price", (F.col("high_views") + F.col("low_views")).alias("weight")) \
        .where("weight > 0")
    # A price is above band b if more than b tenths of the views cost no more than it.
    edges = prices_at_ranks(views, {str(band): lambda n, band=band: F.floor(n * band / bands) + 1 for band in range(bands)})
    edges = edges.groupBy("tier").agg(F.array_sort(F.collect_list("value")).alias("edges"))
    placed = prices.withColumn("tier", F.lit("all")).join(F.broadcast(edges), "tier")  # one row of `bands` prices
    band = F.greatest(F.size(F.filter("edges", lambda edge: edge <= F.col("price"))), F.lit(1))
    banded = placed.groupBy("tier", band.alias("band")).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), *[F.sum(name).alias(name) for name in _COUNTS])
    # At most `bands` rows.
    total = {name: F.sum(name).over(Window.partitionBy("tier")) for name in _COUNTS}
    shared = (F.col("high_views") > 0) & (F.col("low_views") > 0)
    expected = F.sum(F.when(shared, F.try_divide(F.col("low_views") * F.col("high_purchases"), F.col("high_views"))))
    actual = F.sum(F.when(shared, F.col("low_purchases")))
    return banded.select(
        "band", "min_price", "max_price", *_COUNTS,
        F.try_divide(F.try_divide(total["high_purchases"], total["high_views"]),
                     F.try_divide(total["low_purchases"], total["low_views"])).alias("di"),
        F.try_divide(expected.over(Window.partitionBy("tier")), actual.over(Window.partitionBy("tier"))).alias("di_same_prices"))


def proxy_features(snapshots: DataFrame, recommendations: DataFrame, location: DataFrame) -> DataFrame:
    """Per model version and feature: how strongly its values are tied to the user's side of the minority split.

    ``strength`` is Cramér's V without its bias for features of many values: 0 if the value tells nothing about the group,
    1 if it gives the group away. A user counts once per value, so busy users weigh no more than others.
    """
    feature = ["model_version_id", "feature_name"]
    used = snapshots.where("feature_value is not null").select("rec_id", "feature_name", "feature_value") \
        .join(recommendations.select("rec_id", "model_version_id", "user_id").distinct(), "rec_id") \
        .select(*feature, "user_id", "feature_value").distinct()
    cells = used.join(location.select("user_id", is_high_split().alias("high")), "user_id") \
        .groupBy(*feature, "feature_value").agg(F.count(F.lit(1)).alias("rows"), F.count_if("high").alias("high"))
    # Of two groups, chi-square needs only each value's rows and how many of them are in the first.
    sums = cells.groupBy(*feature).agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_values"), F.sum("high").alias("n_high"),
        F.sum(F.col("high") * F.col("high") / F.col("rows")).alias("squares"))
    n, k, high = F.col("n_rows"), F.col("n_values"), F.col("n_high")
    share = high / n
    phi2 = F.try_divide(F.col("squares") / n - share * share, share * (1 - share))
    bias = F.try_divide(k - 1, n - 1)
    most = F.least(k - 1 - (k - 1) * bias, 1 - F.try_divide(F.lit(1), n - 1))
    strength = F.sqrt(F.try_divide(F.greatest(F.lit(0.0), phi2 - bias), most))
    # Without a second value, a repeated one or a second group there is nothing to tell apart.
    telling = (k > 1) & (k < n) & (high > 0) & (high < n)
    return sums.select(*feature, "n_rows", "n_values", F.when(telling, F.round(strength, 4)).otherwise(0.0).alias("strength"))
