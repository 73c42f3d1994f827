"""Warehouse jobs: dimensions, masters, histories, the event fact and fact enrichments.

Jobs that write take an optional ``out_dir``; by default each run writes under a fresh
folder of the session's checkpoint folder and returns what it wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import attribution, carts, fairness, fairness_metrics, warehouse
from cartlens.operators.cleanse import brand_overrides, quarantine
from cartlens.sources import feeds
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.workspace import new_run_dir


def _catalogue(spark, root):
    return read_table(spark, root, "product_catalogue")


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fact's rows (one per accepted hash) without surrogate IDs."""
    return warehouse.fact_survivors(warehouse.accepted_hashed(read_events(spark, root), _catalogue(spark, root)))


def build_fact_event(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the event fact partitioned by event date and the rejected rows with reasons.

    The quarantine rules are a narrow pass (one broadcast lookup of free products), so the
    fact and the quarantine table each evaluate them over the scan instead of writing and
    re-reading every tagged row.
    """
    out = new_run_dir(spark, "build_fact_event", out_dir)
    events, cat = read_events(spark, root), _catalogue(spark, root)
    (quarantine(events, cat).where(F.col("status") == "rejected").drop("status")
     .write.mode("overwrite").parquet(f"{out}/event_quarantine"))
    facts = warehouse.number_facts(warehouse.fact_survivors(warehouse.accepted_hashed(events, cat)))
    (facts.write.mode("overwrite").partitionBy("event_date")
     .parquet(f"{out}/fact_event"))
    return spark.read.parquet(f"{out}/fact_event").select(*warehouse.FACT_COLUMNS)


def cart_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_outcomes(fact_rows(spark, root))


def build_dim_category(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_dim_category(read_events(spark, root))


def build_dim_brand(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_dim_brand(read_events(spark, root))


def build_product(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Product master; the written table keeps brand and category as dimension keys."""
    out = new_run_dir(spark, "build_product", out_dir)
    events = read_events(spark, root)
    product = warehouse.build_product(events)
    brands = warehouse.build_dim_brand(events)
    cats = warehouse.build_dim_category(events).select(
        F.col("full_path").alias("category_code"), "category_id")
    keyed = (product.join(brands.withColumnRenamed("brand_name", "brand"), "brand", "left")
             .join(cats, "category_code", "left"))
    keyed.select("product_id", "brand_id", "category_id", "is_unbranded",
                 F.col("first_seen").alias("created_at"), "brand", "category_code") \
        .write.mode("overwrite").parquet(f"{out}/product")
    written = spark.read.parquet(f"{out}/product")
    return written.select("product_id", "brand", "category_code", "is_unbranded",
                          F.col("created_at").alias("first_seen"))


def build_brand_overrides(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of brands that fill or correct those of events."""
    path = f"{new_run_dir(spark, 'build_brand_overrides', out_dir)}/brand_overrides"
    brand_overrides(read_events(spark, root), _catalogue(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def address_history(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.address_history(read_table(spark, root, "address_observations"))


def build_user(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """User master with pseudonymised email; e-mail, name and phone go to a separate table."""
    out = new_run_dir(spark, "build_user", out_dir)
    user, pii = warehouse.build_user(
        read_events(spark, root), read_user_location(spark, root), read_table(spark, root, "user_accounts"),
        warehouse.address_history(read_table(spark, root, "address_observations")))
    user.write.mode("overwrite").parquet(f"{out}/user")
    pii.write.mode("overwrite").parquet(f"{out}/user_pii")
    return spark.read.parquet(f"{out}/user").select("user_id", "has_account", "email_hash", "signup_date",
                                                    "current_zip")


def build_dim_zip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ZIP dimension; ZIPs left out for a missing city are written to a report table."""
    out = new_run_dir(spark, "build_dim_zip", out_dir)
    dim, left_out = warehouse.build_dim_zip(read_table(spark, root, "zip_reference"))
    left_out.write.mode("overwrite").parquet(f"{out}/dim_zip_left_out")
    return dim


def build_dim_session(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.build_dim_session(read_events(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.price_history(read_events(spark, root), _catalogue(spark, root))


def flatten_census_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.flatten_census(read_table(spark, root, "feed_payloads"))


def flatten_complaint_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.flatten_complaints(read_table(spark, root, "feed_payloads"))


def flatten_zip_county_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.flatten_zip_county(read_table(spark, root, "feed_payloads"))


def event_with_demographics(spark: SparkSession, root: str) -> DataFrame:
    return attribution.event_with_demographics(
        fact_rows(spark, root), warehouse.address_history(read_table(spark, root, "address_observations")),
        feeds.flatten_census(read_table(spark, root, "feed_payloads")))


def price_as_of_event(spark: SparkSession, root: str) -> DataFrame:
    return attribution.price_as_of_event(fact_rows(spark, root), price_history(spark, root))


def attribute_model_version(spark: SparkSession, root: str) -> DataFrame:
    return attribution.attribute_model_version(
        fact_rows(spark, root), read_table(spark, root, "recommendations"), read_table(spark, root, "model_versions"))


def weekly_disparate_impact(spark: SparkSession, root: str) -> DataFrame:
    return fairness.weekly_disparate_impact(attribute_model_version(spark, root), read_user_location(spark, root))


def fairness_gate(spark: SparkSession, root: str, out_dir: str | None = None,
                  metric_table: str | None = None) -> DataFrame:
    """Weekly DI metric rows with pass flags and a block verdict per model version.

    Appends the rows, stamped with an evaluation time, to the fairness metric table
    (``metric_table``, kept across nightly runs; by default one in this run's folder) and
    writes the blocked versions of this run. Returns this run's rows.
    """
    out = new_run_dir(spark, "fairness_gate", out_dir)
    table = metric_table or f"{out}/fairness_metric"
    gate = fairness.fairness_gate(weekly_disparate_impact(spark, root))
    stamp = datetime.now(timezone.utc)
    gate.withColumn("evaluated_at", F.lit(stamp)).write.mode("append").parquet(table)
    written = spark.read.parquet(table).where(F.col("evaluated_at") == F.lit(stamp))
    (written.where("version_blocked").select("model_version_id").distinct()
     .write.mode("overwrite").parquet(f"{out}/blocked_versions"))
    return written.drop("evaluated_at")


def fairness_metric_ledger(spark: SparkSession, root: str, out_dir: str | None = None, metric_table: str | None = None) -> DataFrame:
    """All four fairness metrics per model version and week.

    Appends them, stamped with an evaluation time, to the fairness metric table (``metric_table``, kept across runs; by
    default one in this run's folder) and writes ``missing_metrics``. Returns this run's rows.
    """
    out = new_run_dir(spark, "fairness_metric_ledger", out_dir)
    table = metric_table or f"{out}/fairness_metric"
    recs, versions = read_table(spark, root, "recommendations"), read_table(spark, root, "model_versions")
    served = attribution.attribute_model_version(fact_rows(spark, root), recs, versions, keep=("price_at_event",))
    # All metrics read the attributed events, so those are stored once.
    served.select("user_id", "product_id", "event_time", "event_type_code", "model_version_id", "price_at_event").write.parquet(f"{out}/_served")
    metrics = fairness_metrics.fairness_metrics(spark.read.parquet(f"{out}/_served"), recs, read_user_location(spark, root))
    stamp = datetime.now(timezone.utc)
    metrics.withColumn("evaluated_at", F.lit(stamp)).write.mode("append").parquet(table)
    written = spark.read.parquet(table).where(F.col("evaluated_at") == F.lit(stamp)).drop("evaluated_at")
    fairness_metrics.missing_metrics(written, versions).write.parquet(f"{out}/missing_metrics")
    return written


def recommendation_features(spark: SparkSession, root: str) -> DataFrame:
    return attribution.recommendation_features(read_table(spark, root, "recommendations"),
                                               read_table(spark, root, "feature_snapshots"),
                                               read_table(spark, root, "model_versions"))
