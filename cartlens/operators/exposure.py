"""Viewed-price exposure per minority tier: mean, median, trimming, histograms, quantiles.

All operators start from :func:`cartlens.operators.cohorts.tier_price_weights`, one row
per tier and distinct viewed price with its multiplicity, so exact quantiles are weighted
aggregates over distinct prices rather than sorts of every view. Quantiles are searched on
two levels: prices are counted in buckets of equal width, and only the prices of the bucket
that holds a wanted rank are put in order, so no task holds all prices of a tier. The weights
are read several times; store them if they are costly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _priced(w: DataFrame) -> DataFrame:
    return w.where(F.col("price").isNotNull())


def price_exposure(weights: DataFrame) -> DataFrame:
    """Per tier with a view: n_prices, mean and median viewed price (2 dp, half-even)."""
    p, wt = F.col("price"), F.col("weight")
    has_price = p.isNotNull()
    agg = weights.groupBy("tier", "tier_order").agg(
        F.sum(F.when(has_price, wt).otherwise(F.lit(0))).cast("bigint").alias("n_prices"),
        F.sum(F.when(has_price, p * wt)).alias("_sum"))
    return agg.join(interpolated_quantile(weights, 0.5, "_median"), "tier", "left").select(
        "tier", "tier_order", "n_prices",
        F.bround(F.when(F.col("n_prices") > 0, F.col("_sum") / F.col("n_prices")), 2).alias("mean_price"),
        F.bround("_median", 2).alias("median_price"),
    )


def tier_q99(weights: DataFrame, q: float = 0.99) -> DataFrame:
    """Per tier with views: the interpolated quantile ``q`` of its non-NULL view prices."""
    return weights.select("tier").distinct().join(interpolated_quantile(weights, q, "q99"), "tier", "left")


def trimmed_weights(weights: DataFrame, q: float = 0.99) -> DataFrame:
    """Weights of prices kept by the trim 0 < price < q99, with each row's q99."""
    cut = tier_q99(weights, q)
    # One row per tier: the cut table is as small as the tier list.
    return (weights.join(F.broadcast(cut), "tier", "inner")
            .where((F.col("price") > 0) & (F.col("price") < F.col("q99"))))


def trim_by_quantile(weights: DataFrame, q: float = 0.99) -> DataFrame:
    cut = tier_q99(weights, q)
    stats = trimmed_weights(weights, q).groupBy("tier").agg(
        F.sum("weight").cast("bigint").alias("n_kept"),
        F.min("price").alias("min_kept"), F.max("price").alias("max_kept"))
    return (cut.join(stats, "tier", "left")
            .select("tier", "q99", F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"),
                    "min_kept", "max_kept"))


def density_histogram(weights: DataFrame, bins: int = 60, tiers: tuple[str, ...] | None = None,
                      q: float = 0.99) -> DataFrame:
    """Equal-width density histogram of trimmed prices over each tier's own range.

    Bin b holds lo + (b-1)w <= p < lo + b*w, the last bin also holds hi; empty bins are
    kept; density = n / (N * w), so density * w sums to 1 per tier.
    """
    kept = trimmed_weights(weights, q)
    if tiers is not None:
        kept = kept.where(F.col("tier").isin(*tiers))
    rng = kept.groupBy("tier").agg(F.min("price").alias("lo0"), F.max("price").alias("hi0"),
                                   F.sum("weight").alias("n_tier"))
    rng = rng.select(
        "tier", "n_tier",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    lo, w, p = F.col("lo"), F.col("w"), F.col("price")
    guess = F.floor((p - lo) / w).cast("int") + 1
    exact = (F.when(p < lo + (guess - 1) * w, guess - 1)
             .when(p >= lo + guess * w, guess + 1).otherwise(guess))
    binned = (kept.join(F.broadcast(rng), "tier", "inner")
              .withColumn("bin", F.least(F.greatest(exact, F.lit(1)), F.lit(bins)))
              .groupBy("tier", "bin").agg(F.sum("weight").alias("n")))
    spine = rng.select("tier", "n_tier", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = spine.join(binned, ["tier", "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "tier", F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * w).alias("bin_start"), (lo + F.col("bin") * w).alias("bin_end"),
        n.alias("n"), (n / (F.col("n_tier") * w)).alias("density"),
    )


BUCKETS = 4096


def _spans(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct non-NULL prices per tier with their weight, and per tier their range and number."""
    priced = _priced(weights).groupBy("tier", "price").agg(F.sum("weight").alias("weight"))
    return priced, priced.groupBy("tier").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"), F.sum("weight").alias("n_prices"))


def _prices_at(priced: DataFrame, spans: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    """``(tier, q, value)``: the price at each rank ``target``, counted from 1, of ``targets(tier, q, target)``."""
    width = (F.col("_hi") - F.col("_lo")) / F.lit(buckets)
    bucketed = (priced.join(F.broadcast(spans), "tier")  # one row per tier
                .withColumn("_b", F.when(width > 0, F.least(F.floor((F.col("price") - F.col("_lo")) / width),
                                                            F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")))
    counts = bucketed.groupBy("tier", "_b").agg(F.sum("weight").alias("_n"))
    # At most `buckets` rows per tier.
    upto = Window.partitionBy("tier").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_before", F.col("_cum") - F.col("_n"))
    chosen = (targets.join(counts, "tier")
              .where((F.col("_before") < F.col("target")) & (F.col("_cum") >= F.col("target")))
              .select("tier", "q", "_b", (F.col("target") - F.col("_before")).alias("_rest")))
    inside = bucketed.join(F.broadcast(chosen), ["tier", "_b"])
    # Only the distinct prices of the chosen bucket, for each tier and quantile.
    within = Window.partitionBy("tier", "q").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    return (inside.withColumn("_c", F.sum("weight").over(within)).where(F.col("_c") >= F.col("_rest"))
            .groupBy("tier", "q").agg(F.min("price").alias("value")))


def prices_at_ranks(weights: DataFrame, ranks: dict[str, Callable[[Column], Column]], buckets: int = BUCKETS) -> DataFrame:
    """``(tier, q, value)``: per tier and name in ``ranks``, the price at the rank that it gives for the number of prices."""
    priced, spans = _spans(weights)
    targets = spans.select("tier", F.inline(F.array(*[
        F.struct(F.lit(name).alias("q"), rank(F.col("n_prices")).alias("target")) for name, rank in ranks.items()])))
    return _prices_at(priced, spans, targets, buckets)


def interpolated_quantile(weights: DataFrame, q: float, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Per tier with prices: the quantile ``q``, on a straight line between the two prices around it."""
    priced, spans = _spans(weights)
    at = (F.col("n_prices") - 1) * F.lit(q)
    targets = spans.select("tier", F.inline(F.array(*[F.struct(F.lit(side).alias("q"), (rank + 1).alias("target"))
                                                      for side, rank in (("below", F.floor(at)), ("above", F.ceil(at)))])))
    found = _prices_at(priced, spans, targets, buckets).groupBy("tier").agg(
        F.max(F.when(F.col("q") == "below", F.col("value"))).alias("_below"), F.max(F.when(F.col("q") == "above", F.col("value"))).alias("_above"))
    part = at - F.floor(at)
    line = (1 - part) * F.col("_below") + part * F.col("_above")
    return found.join(F.broadcast(spans), "tier").select("tier", F.when(F.col("_below") == F.col("_above"), F.col("_below")).otherwise(line).alias(name))


def weighted_quantiles(weights: DataFrame, probs=(0.5, 0.99), names=("p50", "p99"),
                       buckets: int = BUCKETS) -> DataFrame:
    """Per tier: n_prices and, per prob, the smallest price whose cumulative count reaches it; an actual price."""
    priced, spans = _spans(weights)
    targets = spans.select("tier", F.inline(F.array(*[
        F.struct(F.lit(name).alias("q"), F.greatest(F.ceil(F.col("n_prices") * F.lit(prob)), F.lit(1)).alias("target"))
        for prob, name in zip(probs, names)])))
    wide = _prices_at(priced, spans, targets, buckets).groupBy("tier").pivot("q", list(names)).agg(F.first("value"))
    return (spans.select("tier", F.col("n_prices").cast("bigint").alias("n_prices"))
            .join(wide, "tier", "left").select("tier", "n_prices", *names))
