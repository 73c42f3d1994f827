"""Fairness metrics: tier funnels, disparate impact, price-exposure divergence and ratio,
equal opportunity, weekly disparate impact per model version and the deployment gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import (
    DI_GATE_THRESHOLD, DI_REPORT_THRESHOLD, RIGHT_CLOSED_TIERS, SPLIT_GROUP_HIGH, SPLIT_GROUP_LOW,
)
from cartlens.functions.cohorts import is_high_split, split_group, tier_order
from cartlens.functions.timecols import utc_week_start
from cartlens.operators.cohorts import attach_overlay, per_user_counts, view_price_weights
from cartlens.operators.funnel import rate


def _tier_wide(events: DataFrame, location: DataFrame) -> DataFrame:
    """One row holding rows, views, carts and purchases of each right-closed tier."""
    joined = attach_overlay(per_user_counts(events), location).withColumn("t", tier_order())
    aggs = []
    for _, order, _, _ in RIGHT_CLOSED_TIERS:
        hit = F.col("t") == order
        for m in ("n_rows", "n_views", "n_carts", "n_purchases"):
            aggs.append(F.sum(F.when(hit, F.col(m)).otherwise(F.lit(0))).cast("bigint").alias(f"{m}_{order}"))
    return joined.agg(*aggs)


def tier_funnel(events: DataFrame, location: DataFrame, with_di: bool = False,
                threshold: float = DI_REPORT_THRESHOLD) -> DataFrame:
    """Per tier present: counts and rates (4 dp); optionally the high/low DI on every row."""
    wide = _tier_wide(events, location)
    if with_di:
        low = rate("n_purchases_0", "n_views_0")
        high = rate("n_purchases_2", "n_views_2")
        present = (F.col("n_rows_0") > 0) & (F.col("n_rows_2") > 0)
        di = F.when(present & (low != 0), F.bround(high / low, 3))
        wide = wide.withColumn("di", di)
    structs = []
    for label, order, _, _ in RIGHT_CLOSED_TIERS:
        structs.append(F.struct(
            F.lit(label).alias("tier"), F.lit(order).cast("int").alias("tier_order"),
            F.col(f"n_rows_{order}").alias("n_rows"), F.col(f"n_views_{order}").alias("n_views"),
            F.col(f"n_carts_{order}").alias("n_carts"), F.col(f"n_purchases_{order}").alias("n_purchases"),
        ))
    keep = ["di"] if with_di else []
    long = wide.select(*keep, F.inline(F.array(*structs))).where(F.col("n_rows") > 0)
    cols = ["tier", "tier_order", "n_views", "n_carts", "n_purchases",
            rate("n_carts", "n_views").alias("cart_per_view"),
            rate("n_purchases", "n_views").alias("purchase_per_view")]
    if with_di:
        cols += [F.col("di"), (F.col("di") >= F.lit(threshold)).alias("passed")]
    return long.select(*cols)


def disparate_impact_tiers(events: DataFrame, location: DataFrame,
                           threshold: float = DI_REPORT_THRESHOLD, rate_digits: int = 4) -> DataFrame:
    """High-tier over low-tier purchase/view from rates rounded first, at 3 dp."""
    wide = _tier_wide(events, location)
    low = rate("n_purchases_0", "n_views_0", rate_digits)
    high = rate("n_purchases_2", "n_views_2", rate_digits)
    out = wide.select(low.alias("low_rate"), high.alias("high_rate"))
    di = F.when(F.col("low_rate") != 0, F.bround(F.col("high_rate") / F.col("low_rate"), 3))
    return out.select("low_rate", "high_rate", di.alias("di"), F.lit(float(threshold)).alias("threshold"),
                      (di >= F.lit(threshold)).alias("passed"))


def disparate_impact_split(events: DataFrame, location: DataFrame,
                           threshold: float = DI_REPORT_THRESHOLD) -> DataFrame:
    """Cohort above the 0.5 share against the rest, from unrounded rates, with the gap."""
    joined = attach_overlay(per_user_counts(events), location).withColumn("hi", is_high_split())
    agg = joined.agg(
        F.sum(F.when(F.col("hi"), F.col("n_views")).otherwise(0)).cast("bigint").alias("high_views"),
        F.sum(F.when(F.col("hi"), F.col("n_purchases")).otherwise(0)).cast("bigint").alias("high_purchases"),
        F.sum(F.when(~F.col("hi"), F.col("n_views")).otherwise(0)).cast("bigint").alias("low_views"),
        F.sum(F.when(~F.col("hi"), F.col("n_purchases")).otherwise(0)).cast("bigint").alias("low_purchases"),
    )
    hr = F.coalesce(rate("high_purchases", "high_views", None), F.lit(0.0))
    lr = F.coalesce(rate("low_purchases", "low_views", None), F.lit(0.0))
    out = agg.withColumn("high_rate", hr).withColumn("low_rate", lr)
    di = F.when(F.col("low_rate") != 0, F.col("high_rate") / F.col("low_rate"))
    return out.withColumn("di", di).select(
        "high_views", "high_purchases", "low_views", "low_purchases", "high_rate", "low_rate", "di",
        ((F.lit(1.0) - F.col("di")) * 100).alias("gap_pct"), (F.col("di") >= F.lit(threshold)).alias("passed"))


def price_exposure_ratio(events: DataFrame, location: DataFrame) -> DataFrame:
    """Mean viewed price of the >0.5 cohort over that of the rest."""
    w = view_price_weights(events, location).where(F.col("price").isNotNull()).withColumn("hi", is_high_split())
    agg = w.agg(
        F.sum(F.when(F.col("hi"), F.col("price") * F.col("weight"))).alias("sa"),
        F.sum(F.when(F.col("hi"), F.col("weight"))).alias("na"),
        F.sum(F.when(~F.col("hi"), F.col("price") * F.col("weight"))).alias("sb"),
        F.sum(F.when(~F.col("hi"), F.col("weight"))).alias("nb"),
    )
    out = agg.select((F.col("sa") / F.col("na")).alias("mean_a"), (F.col("sb") / F.col("nb")).alias("mean_b"))
    return out.withColumn("ratio", F.when(F.col("mean_b") != 0, F.col("mean_a") / F.col("mean_b")))


def exposure_kl(events: DataFrame, location: DataFrame, bins: int = 20) -> DataFrame:
    """KL divergence of >0.5-cohort view prices from the rest over shared bins, add-one smoothed."""
    w = (view_price_weights(events, location).where(F.col("price") > 0)
         .withColumn("hi", is_high_split()).groupBy("hi", "price").agg(F.sum("weight").alias("weight")))
    bounds = w.agg(F.struct(F.min("price").alias("lo"), F.max("price").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(bins)
    p = F.col("price")
    guess = F.when(width > 0, F.floor((p - lo) / width).cast("int") + 1).otherwise(F.lit(1))
    exact = (F.when(p < lo + (guess - 1) * width, guess - 1)
             .when(p >= lo + guess * width, guess + 1).otherwise(guess))
    binned = w.withColumn("bin", F.least(F.greatest(exact, F.lit(1)), F.lit(bins)))
    aggs = [F.sum(F.when(F.col("hi"), F.col("weight")).otherwise(0)).cast("bigint").alias("n_a"),
            F.sum(F.when(~F.col("hi"), F.col("weight")).otherwise(0)).cast("bigint").alias("n_b")]
    for i in range(1, bins + 1):
        at = F.col("bin") == i
        aggs.append(F.sum(F.when(at & F.col("hi"), F.col("weight")).otherwise(0)).alias(f"a{i}"))
        aggs.append(F.sum(F.when(at & ~F.col("hi"), F.col("weight")).otherwise(0)).alias(f"b{i}"))
    wide = binned.agg(*aggs)
    terms = []
    for i in range(1, bins + 1):
        pi = (F.col(f"a{i}") + 1) / (F.col("n_a") + bins)
        qi = (F.col(f"b{i}") + 1) / (F.col("n_b") + bins)
        terms.append(pi * F.log(pi / qi))
    kl = terms[0]
    for t in terms[1:]:
        kl = kl + t
    return wide.select("n_a", "n_b", F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), kl).alias("kl"))


def equal_opportunity(events: DataFrame, recs: DataFrame, location: DataFrame) -> DataFrame:
    """Share of purchased (user, product) pairs recommended before the first purchase, per group."""
    pairs = (events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
                          & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("user_id", "product_id").agg(F.min("event_time").alias("t")))
    first_rec = (recs.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
                 .groupBy("user_id", "product_id").agg(F.min("rec_timestamp").alias("first_rec")))
    flagged = pairs.join(first_rec, ["user_id", "product_id"], "left").select(
        "user_id", F.coalesce(F.col("first_rec") < F.col("t"), F.lit(False)).alias("rec"))
    per_user = flagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pairs"),
                                              F.count_if("rec").alias("n_rec"))
    joined = per_user.join(location.select("user_id", "pct_minority"), "user_id").withColumn("hi", is_high_split())
    wide = joined.agg(
        F.sum(F.when(F.col("hi"), F.col("n_pairs")).otherwise(0)).cast("bigint").alias("pa"),
        F.sum(F.when(F.col("hi"), F.col("n_rec")).otherwise(0)).cast("bigint").alias("ra"),
        F.sum(F.when(~F.col("hi"), F.col("n_pairs")).otherwise(0)).cast("bigint").alias("pb"),
        F.sum(F.when(~F.col("hi"), F.col("n_rec")).otherwise(0)).cast("bigint").alias("rb"),
    )
    tpr_b = rate("rb", "pb", None)
    wide = wide.withColumn("eo_ratio", F.when(tpr_b != 0, rate("ra", "pa", None) / tpr_b))
    rows = F.array(
        F.struct(F.lit(SPLIT_GROUP_HIGH).alias("group_name"), F.col("pa").alias("n_pairs"),
                 F.col("ra").alias("n_recommended")),
        F.struct(F.lit(SPLIT_GROUP_LOW).alias("group_name"), F.col("pb").alias("n_pairs"),
                 F.col("rb").alias("n_recommended")),
    )
    return (wide.select("eo_ratio", F.inline(rows)).where(F.col("n_pairs") > 0)
            .select("group_name", "n_pairs", "n_recommended",
                    rate("n_recommended", "n_pairs", None).alias("tpr"), "eo_ratio"))


def weekly_disparate_impact(attributed: DataFrame, location: DataFrame) -> DataFrame:
    """Per model version and UTC week: views and purchases per split group and their DI."""
    rows = (attributed.where(F.col("model_version_id").isNotNull())
            .withColumn("week_start", utc_week_start("event_time"))
            .groupBy("user_id", "model_version_id", "week_start")
            .agg(F.count_if(F.col("event_type_code") == "view").alias("v"),
                 F.count_if(F.col("event_type_code") == "purchase").alias("p")))
    joined = rows.join(location.select("user_id", "pct_minority"), "user_id").withColumn("g", split_group())
    a = F.col("g") == SPLIT_GROUP_HIGH
    agg = joined.groupBy("model_version_id", "week_start").agg(
        F.sum(F.when(a, F.col("v")).otherwise(0)).cast("bigint").alias("views_a"),
        F.sum(F.when(a, F.col("p")).otherwise(0)).cast("bigint").alias("purchases_a"),
        F.sum(F.when(~a, F.col("v")).otherwise(0)).cast("bigint").alias("views_b"),
        F.sum(F.when(~a, F.col("p")).otherwise(0)).cast("bigint").alias("purchases_b"),
    )
    ra = F.coalesce(rate("purchases_a", "views_a", None), F.lit(0.0))
    rb = F.coalesce(rate("purchases_b", "views_b", None), F.lit(0.0))
    return agg.select(
        "model_version_id", "week_start", F.lit(SPLIT_GROUP_HIGH).alias("group_a"),
        F.lit(SPLIT_GROUP_LOW).alias("group_b"), "views_a", "purchases_a", "views_b", "purchases_b",
        F.when(rb != 0, ra / rb).alias("di"))


def fairness_gate(weekly: DataFrame, threshold: float = DI_GATE_THRESHOLD) -> DataFrame:
    """Long-form metric rows with pass flags, and a block verdict per model version."""
    verdict = weekly.groupBy("model_version_id").agg(
        F.bool_or(F.col("di").isNull() | (F.col("di") < F.lit(threshold))).alias("version_blocked"))
    metrics = weekly.where(F.col("di").isNotNull()).select(
        "model_version_id", "week_start", F.lit("disparate_impact_v2p").alias("metric_type"),
        "group_a", "group_b", F.col("di").alias("metric_value"), F.lit(float(threshold)).alias("threshold"),
        (F.col("di") >= F.lit(threshold)).alias("passed"))
    return metrics.join(verdict, "model_version_id", "left")
