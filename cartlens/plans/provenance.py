"""Load of the recommender's provenance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import provenance, warehouse
from cartlens.operators.target_checks import check_tables
from cartlens.sources.tables import read_events, read_table, read_user_location
from cartlens.workspace import new_run_dir


def load_recommendation_provenance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``recommendation_event`` and ``ml_feature_snapshot``, what was refused of either, and a report of their constraints.

    Returns one row per recommendation ID with its status, reasons and numbers of features loaded and refused. Raises if
    a written table breaks a key or check.
    """
    out = new_run_dir(spark, "load_recommendation_provenance", out_dir)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    events = read_events(spark, root)
    parents = {
        "user": written(warehouse.user_ids(events, read_user_location(spark, root), read_table(spark, root, "user_accounts")), "_users"),
        "dim_session": written(warehouse.session_rows(events).select("session_uuid").distinct(), "_sessions"),
        "product": written(events.where("product_id is not null").select("product_id").distinct(), "_products"),
        "dim_model_version": read_table(spark, root, "model_versions").select("model_version_id"),
    }
    recs = written(provenance.judged_recommendations(read_table(spark, root, "recommendations"), parents), "_recommendations")
    features = written(provenance.judged_features(read_table(spark, root, "feature_snapshots"), recs), "_features")
    fine = F.size("reasons") == 0
    tables = {**parents, "recommendation_event": written(recs.where(fine).drop("reasons"), "recommendation_event"),
              "ml_feature_snapshot": written(features.where(fine).drop("reasons"), "ml_feature_snapshot")}
    written(recs.where(~fine), "recommendation_event_refused")
    written(features.where(~fine), "ml_feature_snapshot_refused")
    report = written(check_tables(tables, provenance.KEYS, provenance.FOREIGN_KEYS, provenance.provenance_checks(), provenance.NOT_NULL),
                     "constraint_report")
    broken = report.where("n_failed > 0").select("constraint", "table_name").collect()
    if broken:
        raise RuntimeError(f"the written provenance tables break constraints: {[tuple(row) for row in broken]}")
    return provenance.load_summary(recs, features)
