"""Cleansing operators: idempotency hashes, deduplication, quarantine, category backfill,
product-master attributes, reference-list checks and category path splitting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import AS_OF, FUTURE_TOLERANCE_SECONDS
from cartlens.functions.events import event_hash, is_known_type, is_valid_session
from cartlens.functions.timecols import ts_literal
from cartlens.operators.temporal import latest_by
from cartlens.schemas import EVENT_COLUMNS

# Order in which deduplication picks the surviving row of a hash (ascending, NULLs first).
SURVIVOR_ORDER = ("user_id", "price", "user_session", "category_id", "category_code", "brand")

# Quarantine reasons, in sorted order.
QUARANTINE_REASONS = ("future_time", "missing_field", "negative_price", "no_session",
                      "unknown_type", "unlisted_zero_price")


def hash_events(events: DataFrame) -> DataFrame:
    """Every row once with ``event_hash`` of time, normalised session, product and type."""
    return events.withColumn("event_hash", event_hash())


def deduplicate(events: DataFrame, order=SURVIVOR_ORDER) -> DataFrame:
    """One row per ``event_hash``: the first row by ``order`` (ascending, NULLs first).

    A minimum over a struct is an aggregate with map-side partial combining, so copies
    are collapsed before the shuffle and no group is materialised as a list.
    """
    hashed = events if "event_hash" in events.columns else hash_events(events)
    rest = [c for c in EVENT_COLUMNS if c not in order]
    best = hashed.groupBy("event_hash").agg(F.min(F.struct(*order, *rest)).alias("_s"))
    return best.select("event_hash", *[F.col(f"_s.{c}").alias(c) for c in EVENT_COLUMNS])


def free_products(catalogue: DataFrame) -> DataFrame:
    """Distinct product IDs that the catalogue lists at a base price of 0."""
    return catalogue.where(F.col("base_price") == 0).select("product_id").distinct()


def with_free_flag(events: DataFrame, catalogue: DataFrame, name: str = "_is_free") -> DataFrame:
    """Every row once, with whether it has a zero price that the catalogue lists for its product.

    Only rows with a zero price meet the catalogue, so the others are not shuffled.
    """
    is_zero = F.coalesce(F.col("price") == 0, F.lit(False))
    free = free_products(catalogue).withColumn(name, F.lit(True))
    zero = events.where(is_zero).join(free, "product_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return events.where(~is_zero).withColumn(name, F.lit(False)).unionByName(zero)


def tag_quarantine(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF,
                   tolerance_seconds: int = FUTURE_TOLERANCE_SECONDS) -> DataFrame:
    """Every row once, all its columns kept, with ``status`` and sorted ``reasons``."""
    flagged = with_free_flag(events, catalogue)
    p = F.col("price")
    checks = {
        "future_time": F.col("event_time") > ts_literal(as_of, tolerance_seconds),
        "missing_field": (F.col("event_time").isNull() | F.col("user_id").isNull()
                          | F.col("product_id").isNull() | p.isNull()),
        "negative_price": p < 0,
        "no_session": ~is_valid_session(),
        "unknown_type": ~is_known_type(),
        "unlisted_zero_price": (p == 0) & ~F.col("_is_free"),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in QUARANTINE_REASONS]))
    out = flagged.withColumn("reasons", reasons).drop("_is_free")
    return out.withColumn("status", F.when(F.size("reasons") > 0, "rejected").otherwise("accepted"))


def quarantine(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF,
               tolerance_seconds: int = FUTURE_TOLERANCE_SECONDS) -> DataFrame:
    """Every row once with ``status`` and sorted ``reasons`` (empty when accepted)."""
    tagged = tag_quarantine(events, catalogue, as_of, tolerance_seconds)
    return tagged.select(*EVENT_COLUMNS, "status", "reasons")


def category_code_map(events: DataFrame) -> DataFrame:
    """category_id to its most frequent non-NULL code (ties: smallest code)."""
    counts = (events.where(F.col("category_id").isNotNull() & F.col("category_code").isNotNull())
              .groupBy("category_id", "category_code").agg(F.count(F.lit(1)).alias("n")))
    # One row per (category, code) pair, ranked within its category.
    win = Window.partitionBy("category_id").orderBy(F.col("n").desc(), F.col("category_code").asc())
    return (counts.withColumn("_r", F.row_number().over(win)).where("_r = 1")
            .select("category_id", F.col("category_code").alias("_mapped_code")))


def backfill_category(events: DataFrame) -> DataFrame:
    mapping = category_code_map(events)
    joined = events.join(mapping, "category_id", "left")
    filled = F.coalesce(F.col("category_code"), F.col("_mapped_code"), F.lit("unmapped"))
    return joined.select(*EVENT_COLUMNS, filled.alias("category_code_filled"))


def product_master(catalogue: DataFrame) -> DataFrame:
    """The latest catalogue listing of each product."""
    return latest_by(catalogue, ["product_id"], ["listed_at", "base_price", "sku"])


def seen_brands(events: DataFrame) -> DataFrame:
    return events.where("product_id is not null").groupBy("product_id", F.col("brand").alias("_brand")).agg(F.count(F.lit(1)).alias("_n"))


def product_brands(seen: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The brand of each product in ``seen(product_id, _brand, _n)``: that of its latest listing with one, else the one seen most often."""
    listed = catalogue.where("brand is not null").groupBy("product_id").agg(
        F.max(F.struct("listed_at", "brand"))["brand"].alias("_listed"))
    usual = seen.groupBy("product_id").agg(
        F.min(F.when(F.col("_brand").isNotNull(), F.struct(-F.col("_n"), "_brand")))["_brand"].alias("_usual"))
    return usual.join(listed, "product_id", "left").select(
        "product_id", F.coalesce("_listed", "_usual").alias("brand"), F.col("_listed").isNotNull().alias("from_catalogue")) \
        .where("brand is not null")


def brand_overrides(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Products with events that lack their brand or name another one, with the brand to use and how many events it mends."""
    seen = seen_brands(events)
    return seen.join(product_brands(seen, catalogue), "product_id").groupBy("product_id", "brand", "from_catalogue").agg(
        F.sum(F.when(F.col("_brand").isNull(), F.col("_n")).otherwise(0)).alias("n_filled"),
        F.sum(F.when(F.col("_brand") != F.col("brand"), F.col("_n")).otherwise(0)).alias("n_corrected"),
    ).where("n_filled + n_corrected > 0")


def apply_product_master(events: DataFrame, catalogue: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Events with brand and category of the product master; ``overrides(product_id, brand)`` win over the master's brand."""
    master = (product_master(catalogue).select(
        "product_id", F.col("brand").alias("_m_brand"), F.col("category_code").alias("_m_code"),
        F.col("category_id").alias("_m_cat"), F.lit(True).alias("in_master")))
    j = events.join(master, "product_id", "left")
    hit = F.coalesce(F.col("in_master"), F.lit(False))
    cols = []
    for c in EVENT_COLUMNS:
        if c == "brand":
            cols.append(F.when(hit, F.col("_m_brand")).otherwise(F.col("brand")).alias("brand"))
        elif c == "category_code":
            cols.append(F.when(hit, F.col("_m_code")).otherwise(F.col("category_code")).alias(c))
        elif c == "category_id":
            cols.append(F.when(hit, F.col("_m_cat")).otherwise(F.col("category_id")).alias(c))
        else:
            cols.append(F.col(c))
    out = j.select(*cols, hit.alias("in_master"))
    if overrides is None:
        return out
    own = overrides.select("product_id", F.col("brand").alias("_o_brand"))
    return out.join(own, "product_id", "left").withColumn("brand", F.coalesce("_o_brand", "brand")).select(*out.columns)


def check_against_lists(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per offending event row and reason: unlisted zero price, non-canonical code."""
    canonical = (
        catalogue.where(F.col("category_code").isNotNull())
        .select(F.col("category_code").alias("_code")).distinct().withColumn("_canonical", F.lit(True)))
    flagged = with_free_flag(events, catalogue)
    flagged = flagged.join(canonical, flagged["category_code"] == canonical["_code"], "left")
    reasons = F.array_compact(F.array(
        F.when((F.col("price") == 0) & ~F.col("_is_free"), F.lit("zero_price_not_free")),
        F.when(F.col("category_code").isNotNull() & F.col("_canonical").isNull(), F.lit("code_not_canonical")),
    ))
    return flagged.select(*EVENT_COLUMNS, F.explode(reasons).alias("reason"))


def split_category_path(events: DataFrame, col: str = "category_code") -> DataFrame:
    """Distinct non-NULL codes with levels (empty segments kept), depth, root and leaf."""
    codes = events.where(F.col(col).isNotNull()).select(col).distinct()
    levels = F.split(F.col(col), r"\.", -1)
    return codes.select(
        F.col(col).alias("category_code"), levels.alias("levels"), F.size(levels).cast("int").alias("depth"),
        F.element_at(levels, 1).alias("root"), F.element_at(levels, -1).alias("leaf"))
