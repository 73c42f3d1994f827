"""Sampling and test-input jobs: seeded samples, sticky ZIPs, weighted draws and planted defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_SEED
from cartlens.operators import sampling
from cartlens.sources.tables import read_events, read_table, read_user_location


def sample_events(spark: SparkSession, root: str, n: int = 10_000, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.sample_rows(read_events(spark, root), n, seed)


def assign_sticky_zip(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.assign_sticky(read_events(spark, root), read_table(spark, root, "zip_reference"), seed)


def perturb_for_rule_tests(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.perturb(read_events(spark, root), seed)


def plant_fairness_bias(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.plant_fairness_bias(read_events(spark, root), read_user_location(spark, root), seed)


def append_replays(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.append_replays(read_events(spark, root), seed)


def price_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return sampling.price_percent_rank(read_table(spark, root, "product_catalogue"))


def weighted_product_draw(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each event row with a product drawn from its user's tier weights over catalogue prices.

    A user's tier is the left-closed tier of the highest share among their overlay rows;
    users without an overlay row draw from tier 0. Weights grow with the product's price
    rank, steeper for higher tiers, so high-minority tiers are steered to dearer products.
    """
    events = read_events(spark, root)
    tiers = sampling.tier_of_users(read_user_location(spark, root))
    weights = sampling.product_weights(sampling.ranked_products(read_table(spark, root, "product_catalogue")))
    numbered = sampling.with_copy_index(events)
    rows = (numbered.join(tiers, "user_id", "left")
            .withColumn("tier", F.coalesce(F.col("tier"), F.lit(0))))
    key = sampling.content_key(numbered)
    drawn = sampling.weighted_draw(rows, weights, seed, key=key)
    return drawn.select(*events.columns, "tier", "drawn_product_id", "price_rank")
