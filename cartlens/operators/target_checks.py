"""Key, foreign-key and CHECK constraints of the warehouse, evaluated on written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.config import AS_OF, EMAIL_PATTERN, EVENT_TYPES, FUTURE_TOLERANCE_SECONDS, ZIP5_PATTERN
from cartlens.functions.timecols import ts_literal

# (table, key columns) of primary keys and UNIQUE constraints.
TARGET_KEYS = [
    ("dim_zip", ["zip5"]), ("ref_census_acs", ["zip5", "year"]), ("dim_brand", ["brand_id"]),
    ("dim_brand", ["brand_name"]), ("dim_category", ["category_id"]), ("dim_category", ["full_path"]),
    ("dim_event_type", ["event_type_code"]), ("dim_model_version", ["model_version_id"]),
    ("dim_model_version", ["version_string"]), ("user", ["user_id"]), ("user", ["email_hash"]),
    ("user_pii", ["user_id"]), ("user_address", ["address_id"]), ("user_address", ["user_id", "valid_from"]),
    ("product", ["product_id"]), ("product", ["sku"]), ("product_price_history", ["product_id", "valid_from"]),
    ("dim_session", ["session_uuid"]), ("fact_event", ["event_id"]), ("fact_event", ["event_hash"]),
]

# (child table, child column, parent table, parent column) foreign keys.
TARGET_FOREIGN_KEYS = [
    ("ref_census_acs", "zip5", "dim_zip", "zip5"),
    ("dim_category", "parent_id", "dim_category", "category_id"),
    ("user_pii", "user_id", "user", "user_id"),
    ("user_address", "user_id", "user", "user_id"),
    ("user_address", "zip5", "dim_zip", "zip5"),
    ("user", "current_address_id", "user_address", "address_id"),
    ("product", "brand_id", "dim_brand", "brand_id"),
    ("product", "category_id", "dim_category", "category_id"),
    ("product_price_history", "product_id", "product", "product_id"),
    ("dim_session", "user_id", "user", "user_id"),
    ("fact_event", "event_type_code", "dim_event_type", "event_type_code"),
    ("fact_event", "user_id", "user", "user_id"),
    ("fact_event", "session_uuid", "dim_session", "session_uuid"),
    ("fact_event", "product_id", "product", "product_id"),
]


def target_checks(as_of=AS_OF) -> list[tuple[str, str, Column]]:
    """(table, check name, passing predicate); NULL passes."""
    return [
        ("dim_zip", "zip5_format", F.col("zip5").rlike(ZIP5_PATTERN)),
        ("user_address", "zip5_format", F.col("zip5").rlike(ZIP5_PATTERN)),
        ("dim_category", "level_range", F.col("level").between(1, 5)),
        ("dim_event_type", "event_type_code", F.col("event_type_code").isin(*EVENT_TYPES)),
        ("user_pii", "email_format", F.col("email").rlike(EMAIL_PATTERN)),
        ("product_price_history", "price_nonneg", F.col("price") >= 0),
        ("fact_event", "price_nonneg", F.col("price_at_event") >= 0),
        ("fact_event", "event_not_future", F.col("event_time") <= ts_literal(as_of, FUTURE_TOLERANCE_SECONDS)),
    ]


NOT_NULL = {
    "fact_event": ["event_hash", "event_time", "event_type_code", "user_id", "session_uuid", "product_id",
                   "price_at_event"],
    "user_address": ["user_id", "zip5", "valid_from", "is_current"],
    "dim_session": ["user_id", "started_at", "last_event_at", "n_events"],
    "dim_category": ["name", "level", "full_path"],
    "dim_zip": ["city", "state_code"],
    "product_price_history": ["price"],
}


def check_written(tables: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """constraint, table_name, n_failed for every key, foreign key, CHECK and NOT NULL of the backfilled tables."""
    return check_tables(tables, TARGET_KEYS, TARGET_FOREIGN_KEYS, target_checks(as_of), NOT_NULL)


def check_tables(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]], foreign_keys: list[tuple[str, str, str, str]],
                 checks: list[tuple[str, str, Column]], not_null: dict[str, list[str]]) -> DataFrame:
    """constraint, table_name, n_failed for the given keys, foreign keys, CHECK predicates and NOT NULL columns."""
    parts = []
    for table, cols in keys:
        df = tables[table]
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        dup = (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed")))
        parts.append(dup.select(F.lit("unique:" + "+".join(cols)).alias("constraint"),
                                F.lit(table).alias("table_name"), F.col("n_failed").cast("bigint")))
    for ct, cc, pt, pc in foreign_keys:
        child = tables[ct].where(F.col(cc).isNotNull()).groupBy(F.col(cc).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parent = tables[pt].select(F.col(pc).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        miss = child.join(parent, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_failed"))
        parts.append(miss.select(F.lit(f"fk:{cc}->{pt}.{pc}").alias("constraint"), F.lit(ct).alias("table_name"),
                                 F.col("n_failed").cast("bigint")))
    per_table: dict[str, list[tuple[str, Column]]] = {}
    for table, name, ok in checks:
        per_table.setdefault(table, []).append(("check:" + name, ~F.coalesce(ok, F.lit(True))))
    for table, cols in not_null.items():
        per_table.setdefault(table, []).extend(("not_null:" + c, F.col(c).isNull()) for c in cols)
    for table, preds in per_table.items():
        agg = tables[table].agg(*[F.count_if(p).alias(f"c{i}") for i, (_, p) in enumerate(preds)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("constraint"), F.lit(table).alias("table_name"),
                     F.col(f"c{i}").cast("bigint").alias("n_failed")) for i, (name, _) in enumerate(preds)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
