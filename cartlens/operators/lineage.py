"""Column-level lineage of the warehouse migration.

The migration map lists, per source column, the target columns it feeds (several joined
by ' + ') and the transform; '(none)' marks target objects with no source column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAP_SCHEMA = "source string, target string, transform string"

# Source-to-target map of the warehouse built by the migration job.
MIGRATION_MAP = [
    ("ecommerce_events.event_time", "fact_event.event_time + fact_event.event_date",
     "kept; at most 5 minutes after the cut-off; UTC day"),
    ("ecommerce_events.event_time", "dim_session.started_at + dim_session.last_event_at", "first and last of the session"),
    ("ecommerce_events.event_time", "product_price_history.valid_from + product_price_history.valid_to", "run bounds"),
    ("ecommerce_events.event_time", "product.created_at", "first event of the product"),
    ("ecommerce_events.event_type", "fact_event.event_type_code", "checked against the four codes"),
    ("ecommerce_events.product_id", "product.product_id + fact_event.product_id + product_price_history.product_id",
     "product master key"),
    ("ecommerce_events.category_id", "dim_category.source_category_id", "smallest ID seen with each full path"),
    ("ecommerce_events.category_code", "dim_category.full_path + dim_category.name + dim_category.level + "
     "dim_category.parent_id + dim_category.category_id + product.category_id",
     "dotted path split into a tree of prefixes with parent links"),
    ("ecommerce_events.brand", "dim_brand.brand_name + dim_brand.brand_id + product.brand_id + product.is_unbranded",
     "moved from the fact to the product"),
    ("ecommerce_events.price", "fact_event.price_at_event + product_price_history.price",
     "decimal(12,2); type-2 price runs"),
    ("ecommerce_events.user_id", "user.user_id + fact_event.user_id", "user master key"),
    ("ecommerce_events.user_id", "dim_session.user_id + dim_session.n_users", "user of the earliest event; distinct users"),
    ("ecommerce_events.user_session", "dim_session.session_uuid + dim_session.n_events + fact_event.session_uuid",
     "trimmed and lower-cased UUID; session dimension"),
    ("user_location.user_id", "user.user_id", "user master key"),
    ("address_observations.user_id", "user_address.user_id", "kept"),
    ("address_observations.zip", "user_address.zip5 + user.current_zip", "type-2 address runs; the latest one"),
    ("address_observations.observed_at", "user_address.valid_from + user_address.valid_to + user_address.is_current",
     "run bounds"),
    ("user_accounts.user_id", "user.user_id + user.has_account + user_pii.user_id", "user master key"),
    ("user_accounts.email", "user.email_hash", "SHA-256 of trimmed lower-case e-mail"),
    ("user_accounts.email", "user_pii.email", "trimmed and lower-cased; NULL if malformed"),
    ("user_accounts.full_name", "user_pii.full_name", "kept"),
    ("user_accounts.phone", "user_pii.phone", "kept"),
    ("user_accounts.signup_date", "user.signup_date", "kept"),
    ("user_accounts.created_at", "user.created_at", "kept"),
    ("product_catalogue.sku", "product.sku", "latest listing; NULL if several products share it"),
    ("product_catalogue.base_price", "product_price_history.list_price", "listing in force at run start"),
    ("zip_reference.zip", "dim_zip.zip5", "trimmed, left-padded to five digits"),
    ("zip_reference.city", "dim_zip.city", "kept; rows without a city left out"),
    ("zip_reference.state_code", "dim_zip.state_code", "kept"),
    ("feed_payloads.file_name", "ref_census_acs.year", "year in the file name"),
    ("feed_payloads.body", "ref_census_acs.zip5 + ref_census_acs.total_pop + ref_census_acs.median_hh_income + "
     "ref_census_acs.pct_white + ref_census_acs.pct_black + ref_census_acs.pct_hispanic",
     "census arrays flattened by header name"),
    ("model_versions.model_version_id", "dim_model_version.model_version_id", "kept"),
    ("model_versions.version_string", "dim_model_version.version_string", "kept"),
    ("model_versions.deployed_at", "dim_model_version.deployed_at", "kept"),
    ("model_versions.retired_at", "dim_model_version.retired_at", "kept"),
    ("model_versions.notes", "dim_model_version.notes", "kept"),
    ("(none)", "dim_event_type.event_type_code + dim_event_type.description", "new: the four event types"),
    ("(none)", "user_address.address_id + user.current_address_id", "new surrogate key in (user_id, valid_from) order"),
    ("(none)", "fact_event.event_id", "new surrogate key in (event_time, event_hash) order"),
    ("(none)", "fact_event.event_hash", "new SHA-256 idempotency key"),
    ("(none)", "data_lineage", "new: lineage records of each run"),
]


def migration_map(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MIGRATION_MAP, MAP_SCHEMA)


def lineage_edges(mapping: DataFrame) -> DataFrame:
    """One record per (source column, target column) pair; new objects have no source."""
    src = F.col("source")
    new = src == "(none)"
    targets = mapping.select("source", "transform", F.explode(F.split("target", r"\s*\+\s*")).alias("t"))
    return targets.select(
        F.when(new, F.lit("(none)")).otherwise(F.split(src, r"\.").getItem(0)).alias("source_table"),
        F.when(~new, F.split(src, r"\.").getItem(1)).alias("source_column"),
        F.split(F.trim("t"), r"\.").getItem(0).alias("target_table"),
        F.try_element_at(F.split(F.trim("t"), r"\."), F.lit(2)).alias("target_column"),
        F.col("transform"))


def source_value_counts(tables: dict[str, DataFrame], edges: DataFrame) -> DataFrame:
    """Non-NULL values read per source column of the edges (one aggregate per table)."""
    pairs = {(r["source_table"], r["source_column"]) for r in
             edges.where(F.col("source_column").isNotNull()).select("source_table", "source_column").distinct().collect()}
    parts = []
    for table in sorted({t for t, _ in pairs}):
        cols = sorted(c for t, c in pairs if t == table)
        agg = tables[table].agg(*[F.count(F.col(c)).alias(c) for c in cols])
        structs = [F.struct(F.lit(table).alias("source_table"), F.lit(c).alias("source_column"),
                            F.col(c).alias("n_source_values")) for c in cols]
        parts.append(agg.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
