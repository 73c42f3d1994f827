"""The warehouse backfill loses no row and describes what it wrote."""

import json

import pytest
from pyspark.sql import functions as F

from cartlens.operators import lineage
from cartlens.plans import migrate, warehouse


@pytest.fixture(scope="module")
def written(spark, sf01, tmp_path_factory):
    out = tmp_path_factory.mktemp("warehouse")
    migrate.migrate_warehouse(spark, sf01, str(out))
    folder, = out.iterdir()
    return lambda name: spark.read.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("table, whole", [
    ("user_address", warehouse.address_history), ("ref_census_acs", warehouse.flatten_census_feed)])
def test_written_and_left_out_rows_are_all_rows(spark, sf01, written, table, whole):
    apart = [json.loads(r.row) for r in written("left_out_rows").where(F.col("table_name") == table).collect()]
    assert apart and all(row["zip5"] for row in apart)
    key = ("user_id", "zip5", "valid_from") if table == "user_address" else ("zip5", "year")
    wanted = sorted(json.dumps([json.loads(r.row)[k] for k in key])
                    for r in migrate.left_out(table, "", whole(spark, sf01)).collect())
    kept = [json.loads(r.row) for r in migrate.left_out(table, "", written(table)).collect()]
    assert sorted(json.dumps([row[k] for k in key]) for row in kept + apart) == wanted


def test_malformed_emails_are_kept_apart(spark, sf01, written):
    given = spark.read.parquet(f"{sf01}/user_accounts.parquet").where("email is not null and user_id is not null").count()
    assert written("user_pii").where("email is not null").count() + written("user_pii_left_out").count() == given
    assert "@" not in "".join(r.row for r in written("left_out_rows").collect())


def test_left_out_counts_and_constraints(written):
    counts = {(r.table_name, r.reason): r.n_left_out for r in written("migration_left_out").collect()}
    rows = written("left_out_rows").groupBy("table_name", "reason").count().collect()
    assert {(r.table_name, r.reason): r["count"] for r in rows}.items() <= counts.items()
    assert written("constraint_report").where("n_failed > 0").count() == 0


def test_a_lost_fact_row_breaks_the_reconciliation(spark, sf01, written):
    events = spark.read.parquet(f"{sf01}/ecommerce_events.parquet")
    accepted = migrate.warehouse.accepted_hashed(events, spark.read.parquet(f"{sf01}/product_catalogue.parquet"))
    fact, rejected = written("fact_event"), written("event_quarantine")
    assert sum(n for _, n in migrate.reconcile(events, accepted, fact, rejected)) == events.count()
    with pytest.raises(RuntimeError, match="accounts for"):
        migrate.reconcile(events, accepted, fact.where("event_id <> 1"), rejected)


def test_lineage_names_exactly_the_written_columns(spark, written):
    edges = lineage.lineage_edges(lineage.migration_map(spark)).where("target_column is not null").collect()
    assert {(e.target_table, e.target_column) for e in edges} == \
        {(table, column) for table in migrate.TARGET_TABLES for column in written(table).columns}
