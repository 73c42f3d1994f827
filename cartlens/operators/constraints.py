"""Checks of the warehouse's declared constraints against data: CHECK predicates, unique
keys, foreign keys and type conformance.

Foreign keys are checked on pre-aggregated child keys (one row per distinct key with its
row count), so a hot key is one row before the join and the counts stay exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.config import (
    AS_OF, BLOCKED_GEO_FEATURES, EMAIL_PATTERN, EVENT_TYPES, FUTURE_TOLERANCE_SECONDS,
    MAX_CATEGORY_LEVEL, UUID_ANY_CASE_PATTERN, ZIP5_PATTERN,
)
from cartlens.functions.timecols import ts_literal


def check_specs(as_of: datetime = AS_OF) -> list[tuple[str, str, str, Column]]:
    """(check, table, column, passing predicate) of the warehouse's CHECK constraints."""
    segs = F.size(F.split(F.col("category_code"), r"\.", -1))
    return [
        ("zip_format", "user_location", "zip", F.col("zip").rlike(ZIP5_PATTERN)),
        ("zip_format", "address_observations", "zip", F.col("zip").rlike(ZIP5_PATTERN)),
        ("category_level", "ecommerce_events", "category_code", segs.between(1, MAX_CATEGORY_LEVEL)),
        ("event_type", "ecommerce_events", "event_type", F.col("event_type").isin(*EVENT_TYPES)),
        ("email_format", "user_accounts", "email", F.col("email").rlike(EMAIL_PATTERN)),
        ("price_nonneg", "ecommerce_events", "price", F.col("price") >= 0),
        ("price_nonneg", "product_catalogue", "base_price", F.col("base_price") >= 0),
        ("event_not_future", "ecommerce_events", "event_time",
         F.col("event_time") <= ts_literal(as_of, FUTURE_TOLERANCE_SECONDS)),
        ("rank_range", "recommendations", "rank", F.col("rank").between(1, 200)),
        ("rec_not_future", "recommendations", "rec_timestamp", F.col("rec_timestamp") <= ts_literal(as_of)),
        ("no_geo_feature", "feature_snapshots", "feature_name", ~F.col("feature_name").isin(*BLOCKED_GEO_FEATURES)),
    ]


def check_constraints(tables: dict[str, DataFrame], as_of: datetime = AS_OF) -> DataFrame:
    """n_checked (non-NULL values) and n_failed per check; each table is scanned once."""
    by_table: dict[str, list] = {}
    for spec in check_specs(as_of):
        by_table.setdefault(spec[1], []).append(spec)
    parts = []
    for table, specs in by_table.items():
        aggs, structs = [], []
        for i, (name, _, col, ok) in enumerate(specs):
            present = F.col(col).isNotNull()
            aggs += [F.count_if(present).alias(f"c{i}"), F.count_if(present & ~ok).alias(f"f{i}")]
            structs.append(F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                                    F.lit(col).alias("column_name"), F.col(f"c{i}").alias("n_checked"),
                                    F.col(f"f{i}").alias("n_failed")))
        parts.append(tables[table].agg(*aggs).select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_specs() -> list[tuple[str, str, list[Column]]]:
    """(check name, table, key expressions) of the keys the warehouse declares unique."""
    email = F.lower(F.trim(F.col("email")))
    return [
        ("user_accounts.user_id", "user_accounts", [F.col("user_id")]),
        ("user_accounts.email", "user_accounts", [email]),
        ("product_catalogue.product_id", "product_catalogue", [F.col("product_id")]),
        ("product_catalogue.sku", "product_catalogue", [F.col("sku")]),
        ("recommendations.rec_id", "recommendations", [F.col("rec_id")]),
        ("address_observations.user_id+address_observations.observed_at", "address_observations",
         [F.col("user_id"), F.col("observed_at")]),
        ("model_versions.version_string", "model_versions", [F.col("version_string")]),
        ("zip_reference.zip", "zip_reference", [F.col("zip")]),
        ("consent_log.consent_id", "consent_log", [F.col("consent_id")]),
    ]


def duplicate_keys(df: DataFrame, keys: list[Column]) -> DataFrame:
    """n_dup_keys and n_dup_rows of a key over rows without NULL key parts."""
    named = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    kdf = df.select(*named)
    for i in range(len(keys)):
        kdf = kdf.where(F.col(f"k{i}").isNotNull())
    counts = kdf.groupBy(*[f"k{i}" for i in range(len(keys))]).agg(F.count(F.lit(1)).alias("n"))
    dup = counts.where(F.col("n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("n_dup_keys"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_dup_rows"))


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[t], keys).select(F.lit(name).alias("check_name"), "n_dup_keys", "n_dup_rows")
             for name, t, keys in key_specs()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fk_specs() -> list[tuple[str, str, str, str]]:
    """(child table, child column, parent table, parent column) references of the raw feeds."""
    return [
        ("ecommerce_events", "user_id", "user_accounts", "user_id"),
        ("ecommerce_events", "product_id", "product_catalogue", "product_id"),
        ("recommendations", "user_id", "user_accounts", "user_id"),
        ("recommendations", "product_id", "product_catalogue", "product_id"),
        ("recommendations", "model_version_id", "model_versions", "model_version_id"),
        ("recommendations", "session_uuid", "ecommerce_events", "user_session"),
        ("feature_snapshots", "rec_id", "recommendations", "rec_id"),
        ("address_observations", "user_id", "user_accounts", "user_id"),
        ("address_observations", "zip", "zip_reference", "zip"),
        ("user_location", "zip", "zip_reference", "zip"),
    ]


def orphan_references(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """n_checked and n_orphans of one reference; NULL references are not checked."""
    keys = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.where(F.col(parent_col).isNotNull())
                                .select(F.col(parent_col).alias("_k")).distinct().withColumn("_hit", F.lit(True)))
    j = keys.join(parents, "_k", "left")
    return j.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_checked"),
                 F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
                 .alias("n_orphans"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for ct, cc, pt, pc in fk_specs():
        ref = f"{ct}.{cc}->{pt}.{pc}"
        parts.append(orphan_references(tables[ct], cc, tables[pt], pc)
                     .select(F.lit(ref).alias("reference"), "n_checked", "n_orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_fact_columns(events: DataFrame) -> DataFrame:
    """Per fact column fed by the event log: NULL sources and non-NULL values that do not convert."""
    price = F.col("price")
    as_dec = price.try_cast("decimal(12,2)")
    price_ok = as_dec.isNotNull() & (as_dec.cast("double") == price)
    specs = [
        ("event_time", "event_time", F.lit(True)),
        ("event_type_code", "event_type", F.col("event_type").isin(*EVENT_TYPES)),
        ("user_id", "user_id", F.lit(True)),
        ("session_uuid", "user_session", F.col("user_session").rlike(UUID_ANY_CASE_PATTERN)),
        ("product_id", "product_id", F.lit(True)),
        ("price_at_event", "price", price_ok),
    ]
    aggs, structs = [], []
    for i, (target, source, ok) in enumerate(specs):
        aggs += [F.count_if(F.col(source).isNull()).alias(f"m{i}"),
                 F.count_if(F.col(source).isNotNull() & ~F.coalesce(ok, F.lit(False))).alias(f"v{i}")]
        structs.append(F.struct(F.lit(target).alias("column_name"), F.col(f"m{i}").alias("n_missing"),
                                F.col(f"v{i}").alias("n_invalid")))
    return events.agg(*aggs).select(F.inline(F.array(*structs)))
