"""Seeded sampling and perturbation tools for building test and null-baseline inputs.

Every draw is a portable MD5-based uniform of the seed and the row's content plus its copy
number among identical rows, so results do not depend on partitioning, file layout or
Spark's random generators, and exact copies still draw independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cartlens.config import DEFAULT_SEED
from cartlens.functions.cohorts import left_closed_tier
from cartlens.functions.seeded import seeded_uniform
from cartlens.workspace import dense_sequence, new_run_dir

# Slices in which draws are counted at once, and rows that one task may put in order.
DRAW_SLICES = 1 << 14
FEW_DRAWS = 4096


def with_copy_index(df: DataFrame, name: str = "_copy") -> DataFrame:
    """Each row once, numbered 1..k among the k rows identical to it in every column."""
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return counts.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias(name))


def content_key(df: DataFrame, copy_col: str = "_copy") -> list[Column]:
    key = []
    for f in df.schema.fields:
        if f.name == copy_col:
            continue
        c = F.col(f.name)
        key.append(F.unix_micros(c) if isinstance(f.dataType, TimestampType) else c)
    return key + [F.col(copy_col)]


def draw(df: DataFrame, seed: int, salt: str, copy_col: str = "_copy") -> Column:
    return seeded_uniform(seed, salt, *content_key(df, copy_col))


def _smallest_draws(drawn: DataFrame, n: int, ties: list[str]) -> DataFrame:
    """The ``n`` rows with the smallest ``_u`` in [0, 1), found without sorting them in one task.

    Draws are counted in slices of a range that shrinks around the n-th smallest; only the rows of its last slice,
    a few thousand at most unless their draws are equal, are put in order.
    """
    low, width, missing = 0.0, 1.0, n
    while True:
        place = F.floor((F.col("_u") - low) / (width / DRAW_SLICES)).cast("int")
        inside = drawn.where((F.col("_u") >= low) & (F.col("_u") < low + width))
        counts = sorted((row["place"], row["count"]) for row in inside.groupBy(place.alias("place")).count().collect())
        if sum(count for _, count in counts) <= missing:
            return drawn.where(F.col("_u") < low + width)
        for place_at, count in counts:
            if count >= missing:
                break
            missing -= count
        low, width = low + place_at * width / DRAW_SLICES, width / DRAW_SLICES
        if count <= FEW_DRAWS or width <= 2.0**-48:
            last = drawn.where((F.col("_u") >= low) & (F.col("_u") < low + width)).orderBy("_u", *ties).limit(missing)
            return drawn.where(F.col("_u") < low).unionByName(last)


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    Rows are keyed by a 128-bit hash of their content, and only the keys with their copy
    counts are shuffled (16 bytes a row instead of whole rows). Every copy of a key gets its
    own seeded draw; the n smallest draws are taken over keys, and only the rows of chosen
    keys are read back. The result depends on the seed and the rows, not on partitioning.
    """
    cols = df.columns
    key = content_key(df.withColumn("_copy", F.lit(0)))[:-1]
    keyed = (df.withColumn("_h1", F.xxhash64(F.lit(seed), *key))
             .withColumn("_h2", F.xxhash64(F.lit(seed + 1_000_003), *key)))
    path = f"{new_run_dir(df.sparkSession, 'sample')}/keys"
    keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_k")).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    copies = counts.select("_h1", "_h2", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("_copy"))
    drawn = copies.withColumn("_u", seeded_uniform(seed, "sample", F.col("_h1"), F.col("_h2"), F.col("_copy")))
    take = _smallest_draws(drawn, n, ["_h1", "_h2", "_copy"]).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_take"))
    picked = keyed.join(take, ["_h1", "_h2"], "inner")
    # Only rows of chosen keys reach this window.
    order = Window.partitionBy("_h1", "_h2").orderBy(*cols)
    return picked.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= F.col("_take")).select(*cols)


def assign_sticky(users: DataFrame, zips: DataFrame, seed: int = DEFAULT_SEED,
                  columns=("zip", "pct_minority", "median_income")) -> DataFrame:
    """One reference row per distinct user, uniformly chosen from the seed and user_id alone."""
    numbered = dense_sequence(zips.select(*columns), ["zip"], "_zip_no", start=0)
    n = numbered.count()
    ids = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    pick = F.floor(seeded_uniform(seed, "zip", F.col("user_id")) * F.lit(n)).cast("bigint")
    return (ids.withColumn("_zip_no", pick).join(numbered, "_zip_no", "inner")
            .select("user_id", *columns))


def perturb(events: DataFrame, seed: int = DEFAULT_SEED, null_code: float = 0.30, null_brand: float = 0.15,
            zero_price: float = 0.002, negative_price: float = 0.0005, empty_session: float = 0.001) -> DataFrame:
    """Plant NULL codes and brands, zero and -1 prices and empty sessions by independent draws."""
    cols = events.columns
    n = with_copy_index(events)
    u_code, u_brand = draw(n, seed, "null_code"), draw(n, seed, "null_brand")
    u_price, u_sess = draw(n, seed, "price"), draw(n, seed, "empty_session")
    price = (F.when(u_price < zero_price, F.lit(0.0))
             .when(u_price < zero_price + negative_price, F.lit(-1.0)).otherwise(F.col("price")))
    changed = {
        "category_code": F.when(u_code < null_code, F.lit(None).cast("string")).otherwise(F.col("category_code")),
        "brand": F.when(u_brand < null_brand, F.lit(None).cast("string")).otherwise(F.col("brand")),
        "price": price,
        "user_session": F.when(u_sess < empty_session, F.lit("")).otherwise(F.col("user_session")),
    }
    return n.select(*[changed.get(c, F.col(c)).alias(c) for c in cols])


def plant_fairness_bias(events: DataFrame, location: DataFrame, seed: int = DEFAULT_SEED,
                        purchase_share: float = 0.25, cart_share: float = 0.20, cut: float = 0.60) -> DataFrame:
    """Relabel a share of top-tier users' purchases and carts as views."""
    cols = events.columns
    top = (location.where(F.col("pct_minority") >= cut).select("user_id").distinct()
                            .withColumn("_top", F.lit(True)))
    n = with_copy_index(events)
    u = draw(n, seed, "bias")
    t = F.col("event_type")
    is_top = F.coalesce(F.col("_top"), F.lit(False))
    relabel = is_top & (((t == "purchase") & (u < purchase_share)) | ((t == "cart") & (u < cart_share)))
    out = n.join(top, "user_id", "left").withColumn("event_type", F.when(relabel, F.lit("view")).otherwise(t))
    return out.select(*cols)


def append_replays(events: DataFrame, seed: int = DEFAULT_SEED, fraction: float = 0.005) -> DataFrame:
    """Every row once plus an exact copy of each row drawn with probability ``fraction``."""
    cols = events.columns
    n = with_copy_index(events)
    replays = n.where(draw(n, seed, "replay") < fraction).select(*cols)
    return events.select(*cols).unionByName(replays)


def current_listings(catalogue: DataFrame) -> DataFrame:
    """Each product's latest listing (by listed_at, ties by the larger base price)."""
    best = catalogue.groupBy("product_id").agg(F.max(F.struct("listed_at", "base_price")).alias("_l"))
    return best.select("product_id", F.col("_l.base_price").alias("base_price"))


def ranked_products(catalogue: DataFrame) -> DataFrame:
    """Current listings numbered 1..n by (base_price, product_id), with n on every row."""
    ranked = dense_sequence(current_listings(catalogue), ["base_price", "product_id"], "rank_no")
    n = ranked.count()
    return ranked.withColumn("n_products", F.lit(n).cast("bigint"))


def price_percent_rank(catalogue: DataFrame) -> DataFrame:
    """(r - 1) / (n - 1) of each product's current price among all products; 0 when n = 1."""
    ranked = ranked_products(catalogue)
    rank = F.when(F.col("n_products") > 1, (F.col("rank_no") - 1) / (F.col("n_products") - 1)).otherwise(F.lit(0.0))
    return ranked.select("product_id", "base_price", rank.alias("price_rank"))


def product_weights(ranked: DataFrame, tilt: float = 1.6, base: float = 0.15, step: float = 0.35,
                    tiers=(0, 1, 2)) -> DataFrame:
    """Per tier and product: the draw interval [cdf_lo, cdf_hi) of weight exp(k * price_rank).

    ``ranked`` comes from :func:`ranked_products`. Ranks are evenly spaced, so with
    k = tilt * (base + step * tier) and x = k / (n - 1) the cumulative weight of the first r
    products is a geometric series: cdf(r) = expm1(x * r) / expm1(x * n) (r / n when k = 0).
    Every interval is a closed form of the product's own rank; no running sum is needed.
    """
    r, n = F.col("rank_no").cast("double"), F.col("n_products").cast("double")
    parts = []
    for t in tiers:
        k = tilt * (base + step * t)
        x = F.when(n > 1, F.lit(k) / (n - 1)).otherwise(F.lit(0.0))

        def cdf(m):
            return F.when(x == 0, m / n).otherwise(F.expm1(x * m) / F.expm1(x * n))

        parts.append(ranked.select(
            F.lit(t).alias("tier"), "product_id", "rank_no", "n_products", x.alias("growth"),
            F.when(n > 1, (r - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("price_rank"),
            cdf(r - 1).alias("cdf_lo"),
            F.when(r == n, F.lit(1.0 + 1e-9)).otherwise(cdf(r)).alias("cdf_hi")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weighted_draw(rows: DataFrame, weights: DataFrame, seed: int = DEFAULT_SEED,
                  tier_col: str = "tier", key: list[Column] | None = None) -> DataFrame:
    """Draw one product per row from its tier's weights with a seeded uniform (with replacement).

    ``weights`` comes from :func:`product_weights`. Its cumulative weights have a closed form, whose inverse turns the
    draw into the rank of one product; each row then meets that product only.
    """
    u = seeded_uniform(seed, "product", *(key or [F.col(c) for c in rows.columns]))
    # One row per tier.
    shape = weights.groupBy(F.col("tier").alias(tier_col)).agg(F.first("growth").alias("_x"), F.first("n_products").cast("double").alias("_n"))
    r = rows.join(F.broadcast(shape), tier_col).withColumn("_u", u)
    x, n = F.col("_x"), F.col("_n")
    upto = lambda rank: F.when(x == 0, rank / n).otherwise(F.expm1(x * rank) / F.expm1(x * n))
    found = F.floor(F.when(x == 0, F.col("_u") * n).otherwise(F.log1p(F.col("_u") * F.expm1(x * n)) / x)) + 1
    r = r.withColumn("_found", found)
    # Rounding can miss the rank by one.
    rank = F.when(F.col("_u") < upto(F.col("_found") - 1), F.col("_found") - 1).when(F.col("_u") >= upto(F.col("_found")), F.col("_found") + 1) \
        .otherwise(F.col("_found"))
    r = r.withColumn("rank_no", F.greatest(F.least(rank, n.cast("long")), F.lit(1)).cast("long"))
    products = weights.select(F.col("tier").alias(tier_col), F.col("rank_no").cast("long").alias("rank_no"), F.col("product_id").alias("drawn_product_id"), "price_rank")
    return r.join(products, [tier_col, "rank_no"]).drop("_u", "_x", "_n", "_found", "rank_no")


def tier_of_users(location: DataFrame) -> DataFrame:
    """Left-closed tier (0, 1, 2) of each user's highest overlay share."""
    return (location.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max("pct_minority").alias("pct_minority"))
            .select("user_id", left_closed_tier("pct_minority").alias("tier")))
