"""Backfill of the whole warehouse from the flat event log, overlay, masters and feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import AS_OF, EMAIL_PATTERN
from cartlens.operators import lineage, target_checks, warehouse
from cartlens.operators.cleanse import quarantine
from cartlens.sources import feeds
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.workspace import new_run_dir

TARGET_TABLES = ("dim_zip", "ref_census_acs", "dim_brand", "dim_category", "dim_event_type", "dim_model_version",
                 "user", "user_pii", "user_address", "product", "product_price_history", "dim_session", "fact_event")


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    # Hashes and sessions are random hex digits, which the default codec leaves as they are.
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _together(tasks: dict) -> dict:
    """Run independent table builds as concurrent Spark jobs; returns their results by name."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def left_out(table: str, reason: str, rows: DataFrame) -> DataFrame:
    """Rows that a constraint keeps out of ``table``, each as JSON with the reason."""
    return rows.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                       F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))


def reconcile(events: DataFrame, accepted: DataFrame, fact: DataFrame, rejected: DataFrame) -> list[tuple[str, int]]:
    """Count fact rows, other copies of accepted rows, and rejected rows; raises unless they add up to all events."""
    copies = accepted.groupBy("event_hash").agg((F.count(F.lit(1)) - 1).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)))
    outcomes = [("accepted", fact.count()), ("duplicate", copies.first()[0]), ("rejected", rejected.count())]
    found, given = sum(n for _, n in outcomes), events.count()
    if found != given:
        raise RuntimeError(f"the backfill accounts for {found} of {given} event rows: {outcomes}")
    return outcomes


def migrate_warehouse(spark: SparkSession, root: str, out_dir: str | None = None,
                      as_of: datetime = AS_OF) -> DataFrame:
    """Write every warehouse table, check its constraints and reconcile the event rows.

    Rows that cannot enter a table without breaking a constraint (addresses or census rows
    whose ZIP is not in the ZIP dimension, SKUs shared by products) go to ``left_out_rows``
    with their table and reason. Malformed e-mails are personal data and go to
    ``user_pii_left_out``, a table of its own. ``migration_left_out`` counts both. Independent
    tables are built as concurrent jobs. Returns one row per outcome: accepted (fact rows),
    duplicate (other accepted copies) and rejected.
    """
    out = new_run_dir(spark, "migrate_warehouse", out_dir)

    def t(name: str) -> str:
        return f"{out}/{name}"

    events = read_events(spark, root)
    catalogue = read_table(spark, root, "product_catalogue")
    dim_zip_df, no_city = warehouse.build_dim_zip(read_table(spark, root, "zip_reference"))

    first = _together({
        "dim_zip": lambda: _write(dim_zip_df, t("dim_zip")),
        "dim_brand": lambda: _write(warehouse.build_dim_brand(events), t("dim_brand")),
        "dim_category": lambda: _write(warehouse.build_dim_category(events), t("dim_category")),
        "dim_event_type": lambda: _write(warehouse.build_dim_event_type(spark), t("dim_event_type")),
        "dim_model_version": lambda: _write(read_table(spark, root, "model_versions"), t("dim_model_version")),
        "addresses_all": lambda: _write(warehouse.address_history(read_table(spark, root, "address_observations")),
                                        t("_address_stage")),
        "product_price_history": lambda: _write(warehouse.price_history(events, catalogue, as_of),
                                                t("product_price_history")),
        "dim_session": lambda: _write(warehouse.build_dim_session(events, as_of), t("dim_session")),
        "event_quarantine": lambda: _write(quarantine(events, catalogue, as_of).where(F.col("status") == "rejected")
                                           .drop("status"), t("event_quarantine")),
        "census_all": lambda: _write(feeds.flatten_census(read_table(spark, root, "feed_payloads")),
                                     t("_census_stage")),
    })
    zips = first["dim_zip"].select("zip5")
    accepted = warehouse.accepted_hashed(events, catalogue, as_of)
    user_df, pii_df = warehouse.build_user(events, read_user_location(spark, root),
                                           read_table(spark, root, "user_accounts"), first["addresses_all"])
    product = warehouse.build_product(events)
    skus = catalogue.groupBy("product_id").agg(F.max(F.struct("listed_at", "sku"))["sku"].alias("sku"))
    shared = skus.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sku")
    keyed = (product.join(first["dim_brand"].withColumnRenamed("brand_name", "brand"), "brand", "left")
             .join(first["dim_category"].select(F.col("full_path").alias("category_code"), "category_id"),
                   "category_code", "left")
             .join(skus.join(shared, "sku", "left_anti"), "product_id", "left"))
    email = F.lower(F.trim(F.col("email")))
    well_formed = F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))

    second = _together({
        "ref_census_acs": lambda: _write(first["census_all"].join(zips, "zip5", "left_semi"), t("ref_census_acs")),
        "users": lambda: _write(user_df.drop("current_address_id"), t("_user_stage")),
        "user_pii": lambda: _write(pii_df.withColumn("email", F.when(well_formed, email)), t("user_pii")),
        "user_pii_left_out": lambda: _write(pii_df.where(F.col("email").isNotNull() & ~well_formed)
                                            .select("user_id", "email"), t("user_pii_left_out")),
        "product": lambda: _write(keyed.select("product_id", "sku", "brand_id", "category_id", "is_unbranded",
                                               F.col("first_seen").alias("created_at")), t("product")),
        "fact_event": lambda: _write(warehouse.number_facts(warehouse.fact_survivors(accepted)),
                                     t("fact_event"), partition_by="event_date"),
    })
    users = second["users"]
    in_known_zip = first["addresses_all"].join(zips, "zip5", "left_semi")
    addresses = _write(in_known_zip.join(users.select("user_id"), "user_id", "left_semi"), t("user_address"))
    current = addresses.where("is_current").select("user_id", F.col("address_id").alias("current_address_id"))
    _write(users.join(current, "user_id", "left"), t("user"))

    tables = {name: spark.read.parquet(t(name)) for name in TARGET_TABLES}
    apart = [
        left_out("dim_zip", "no city", no_city),
        left_out("ref_census_acs", "ZIP not in dim_zip", first["census_all"].join(zips, "zip5", "left_anti")),
        left_out("user_address", "ZIP not in dim_zip", first["addresses_all"].join(zips, "zip5", "left_anti")),
        left_out("user_address", "user not in user", in_known_zip.join(users.select("user_id"), "user_id", "left_anti")),
        left_out("product.sku", "SKU of several products",
                 skus.join(shared, "sku", "left_semi").join(product.select("product_id"), "product_id", "left_semi")),
    ]
    rows_apart = _write(reduce(DataFrame.unionByName, apart), t("left_out_rows"))
    emails_apart = second["user_pii_left_out"].select(
        F.lit("user_pii.email").alias("table_name"), F.lit("malformed").alias("reason"))
    n_left_out = rows_apart.select("table_name", "reason").unionByName(emails_apart).groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("n_left_out"))
    stamp = datetime.now(timezone.utc)
    edges = lineage.lineage_edges(lineage.migration_map(spark)).withColumn("captured_at", F.lit(stamp))
    last = _together({
        "constraint_report": lambda: target_checks.check_written(tables, as_of).write.mode("overwrite")
        .parquet(t("constraint_report")),
        "migration_left_out": lambda: n_left_out.write.mode("overwrite").parquet(t("migration_left_out")),
        "data_lineage": lambda: edges.write.mode("append").parquet(t("data_lineage")),
        "outcomes": lambda: reconcile(events, accepted, tables["fact_event"], first["event_quarantine"]),
    })
    return spark.createDataFrame(last["outcomes"], "outcome string, n_rows bigint")
