"""Normalisation of the flat event log into the warehouse: dimensions, masters, type-2
histories, the session dimension and the deduplicated event fact.

Surrogate keys of dimensions come from :func:`cartlens.workspace.dense_sequence`, ordered by the
natural key, so a rerun over the same input gives the same IDs and no single task numbers rows.
Facts are numbered while they are written, with gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import AS_OF, EVENT_TYPES, FUTURE_TOLERANCE_SECONDS, MAX_CATEGORY_LEVEL
from cartlens.functions.events import event_hash, is_valid_code, is_valid_session, normalized_session
from cartlens.functions.timecols import ts_literal, utc_date
from cartlens.operators.cleanse import quarantine
from cartlens.operators.temporal import scd2_runs
from cartlens.workspace import dense_sequence, increasing_ids

# Descriptions of the four event types of the event-type dimension.
EVENT_TYPE_DESCRIPTIONS = {
    "view": "Product page viewed",
    "cart": "Product added to cart",
    "remove_from_cart": "Product removed from cart",
    "purchase": "Product purchased",
}

FACT_COLUMNS = ["event_id", "event_hash", "event_time", "event_type_code", "user_id", "session_uuid",
                "product_id", "price_at_event"]


def zip5(c: str) -> F.Column:
    """Trimmed ZIP of 1-5 digits left-padded to five; NULL for anything else."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^[0-9]{1,5}$"), F.lpad(t, 5, "0"))


def build_dim_zip(zips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension, left_out): five-digit ZIPs with city and state; rows without a city apart."""
    z = zips.withColumn("zip5", zip5("zip")).where(F.col("zip5").isNotNull())
    dim = z.where(F.col("city").isNotNull()).select("zip5", "city", "state_code")
    left_out = z.where(F.col("city").isNull()).select("zip", "zip5", "state_code")
    return dim, left_out


def build_dim_event_type(spark) -> DataFrame:
    rows = [(code, EVENT_TYPE_DESCRIPTIONS[code]) for code in EVENT_TYPES]
    return spark.createDataFrame(rows, "event_type_code string, description string")


def build_dim_brand(events: DataFrame) -> DataFrame:
    brands = events.where(F.col("brand").isNotNull()).select(F.col("brand").alias("brand_name")).distinct()
    return dense_sequence(brands, ["brand_name"], "brand_id").select("brand_id", "brand_name")


def is_tree_code(c: str = "category_code") -> F.Column:
    """Codes the category tree accepts: well-formed and at most five levels deep."""
    return F.coalesce(is_valid_code(c) & (F.size(F.split(F.col(c), r"\.")) <= MAX_CATEGORY_LEVEL),
                      F.lit(False))


def build_dim_category(events: DataFrame) -> DataFrame:
    """One row per prefix of every valid path, with parent links and the source category ID."""
    paths = (events.where(is_tree_code()).groupBy("category_code")
             .agg(F.min("category_id").alias("source_category_id")))
    levels = paths.select("category_code", F.split("category_code", r"\.").alias("lv"))
    prefixes = (levels.select(F.posexplode("lv").alias("i", "name"), "lv")
                .select(F.array_join(F.slice("lv", 1, F.col("i") + 1), ".").alias("full_path"),
                        "name", (F.col("i") + 1).cast("smallint").alias("level"))
                .distinct())
    keyed = dense_sequence(prefixes, ["full_path"], "category_id")
    parents = keyed.select(F.col("full_path").alias("_parent_path"), F.col("category_id").alias("parent_id"))
    parent_path = F.regexp_replace("full_path", r"\.[^.]*$", "")
    with_parent = (keyed.withColumn("_parent_path", F.when(F.col("level") > 1, parent_path))
                   .join(parents, "_parent_path", "left"))
    return (with_parent.join(paths.withColumnRenamed("category_code", "full_path"), "full_path", "left")
            .select("category_id", "parent_id", "name", "level", "full_path", "source_category_id"))


def build_product(events: DataFrame) -> DataFrame:
    """Latest non-NULL brand and valid code per product, unbranded flag and first sighting."""
    timed = F.col("event_time").isNotNull()
    has_brand = timed & F.col("brand").isNotNull()
    has_code = timed & is_tree_code()
    per = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max(F.when(has_brand, F.struct("event_time", "brand"))).alias("_b"),
        F.max(F.when(has_code, F.struct("event_time", "category_code"))).alias("_c"),
        F.count("brand").alias("_n_brand"),
        F.min("event_time").alias("first_seen"))
    return per.select("product_id", F.col("_b.brand").alias("brand"),
                      F.col("_c.category_code").alias("category_code"),
                      (F.col("_n_brand") == 0).alias("is_unbranded"), "first_seen")


def session_rows(events: DataFrame, as_of: datetime = AS_OF,
                 tolerance_seconds: int = FUTURE_TOLERANCE_SECONDS) -> DataFrame:
    """Rows that may enter the session dimension, with the normalised session UUID."""
    return (events.where(is_valid_session() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                         & (F.col("event_time") <= ts_literal(as_of, tolerance_seconds)))
            .withColumn("session_uuid", normalized_session()))


def build_dim_session(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Owner (user of the earliest event, ties smallest user), span and counts per session."""
    rows = session_rows(events, as_of)
    return rows.groupBy("session_uuid").agg(
        F.min(F.struct("event_time", "user_id"))["user_id"].alias("user_id"),
        F.min("event_time").alias("started_at"), F.max("event_time").alias("last_event_at"),
        F.count(F.lit(1)).cast("int").alias("n_events"),
        F.count_distinct("user_id").cast("int").alias("n_users"))


def accepted_hashed(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Rows accepted by the quarantine rules, with their idempotency hash."""
    tagged = quarantine(events, catalogue, as_of)
    return tagged.where(F.col("status") == "accepted").drop("status", "reasons") \
        .withColumn("event_hash", event_hash())


def fact_survivors(accepted: DataFrame) -> DataFrame:
    """One row per hash among accepted rows: the copy with the smallest user, then price."""
    per = accepted.groupBy("event_hash").agg(
        F.min(F.struct("user_id", "price", "event_time", "event_type", "product_id",
                       normalized_session().alias("session_uuid"))).alias("s"))
    return per.select(
        "event_hash", F.col("s.event_time").alias("event_time"),
        F.col("s.event_type").alias("event_type_code"), F.col("s.user_id").alias("user_id"),
        F.col("s.session_uuid").alias("session_uuid"), F.col("s.product_id").alias("product_id"),
        F.col("s.price").cast("decimal(12,2)").alias("price_at_event"))


def number_facts(facts: DataFrame, start: int = 1) -> DataFrame:
    """Facts with their date and IDs that increase with (event_time, event_hash).

    They come in the order in which a table partitioned by date is written. The hash follows from other columns, so it
    isn't shuffled; facts of the same time are in one range, where it is made again.
    """
    dated = facts.drop("event_hash").withColumn("event_date", utc_date("event_time"))
    hashed = {"event_hash": event_hash(session_col="session_uuid", type_col="event_type_code")}
    return increasing_ids(dated, ["event_date", "event_time"], "event_id", start, hashed).select(*FACT_COLUMNS, "event_date")


def price_observations(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Largest non-negative price per product and instant, up to the cut-off plus tolerance."""
    ok = (F.col("product_id").isNotNull() & (F.col("price") >= 0) & F.col("event_time").isNotNull()
          & (F.col("event_time") <= ts_literal(as_of, FUTURE_TOLERANCE_SECONDS)))
    return events.where(ok).groupBy("product_id", "event_time").agg(F.max("price").alias("price"))


def price_history(events: DataFrame, catalogue: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Type-2 price runs per product with the list price in force at each run's start."""
    runs = scd2_runs(price_observations(events, as_of), ["product_id"], "event_time", "price")
    listings = catalogue.select("product_id", F.col("listed_at"), F.col("base_price"))
    # Listings per product are few, so the per-run candidates stay small.
    cand = runs.join(listings, "product_id", "left")
    best = cand.groupBy("product_id", "valid_from", "valid_to", "price").agg(
        F.max(F.when(F.col("listed_at") <= F.col("valid_from"),
                     F.struct("listed_at", "base_price"))).alias("_l"))
    return best.select("product_id", F.col("price").cast("decimal(12,2)").alias("price"),
                       F.col("_l.base_price").cast("decimal(12,2)").alias("list_price"),
                       "valid_from", "valid_to")


def address_history(observations: DataFrame) -> DataFrame:
    """Type-2 address rows per user: one per move, with ``is_current`` and an address ID."""
    obs = observations.withColumn("zip5", zip5("zip")).where(
        F.col("zip5").isNotNull() & F.col("user_id").isNotNull() & F.col("observed_at").isNotNull())
    latest = obs.groupBy("user_id", "observed_at").agg(F.max(F.struct("obs_id", "zip5"))["zip5"].alias("zip5"))
    runs = scd2_runs(latest, ["user_id"], "observed_at", "zip5")
    keyed = dense_sequence(runs, ["user_id", "valid_from"], "address_id")
    return keyed.select("address_id", "user_id", "zip5", "valid_from", "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))


def email_hash(c: str = "email") -> F.Column:
    return F.sha2(F.lower(F.trim(F.col(c))), 256)


def user_ids(events: DataFrame, location: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every user that an event, the overlay or an account names, once."""
    return (events.select("user_id").union(location.select("user_id")).union(accounts.select("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())


def build_user(events: DataFrame, location: DataFrame, accounts: DataFrame,
               addresses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user, user_pii): users of all three sources; a shared email hash stays with the earliest account."""
    ids = user_ids(events, location, accounts)
    acc = accounts.where(F.col("user_id").isNotNull()).withColumn("_h", email_hash())
    owner = (acc.where(F.col("_h").isNotNull()).groupBy("_h")
             .agg(F.min(F.struct("created_at", "user_id"))["user_id"].alias("_owner")))
    acc = acc.join(owner, "_h", "left").select(
        "user_id", F.when(F.col("_owner") == F.col("user_id"), F.col("_h")).alias("email_hash"),
        "signup_date", "created_at", F.lit(True).alias("has_account"))
    current = addresses.where("is_current").select("user_id", F.col("zip5").alias("current_zip"),
                                                   F.col("address_id").alias("current_address_id"))
    user = (ids.join(acc, "user_id", "left").join(current, "user_id", "left")
            .select("user_id", F.coalesce("has_account", F.lit(False)).alias("has_account"), "email_hash",
                    "signup_date", "current_zip", "current_address_id", "created_at"))
    pii = accounts.where(F.col("user_id").isNotNull()).select("user_id", "email", "full_name", "phone")
    return user, pii
