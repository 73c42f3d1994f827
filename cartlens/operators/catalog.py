"""A stored catalogue of data-quality rules, evaluated as SQL predicates against thresholds.

Each rule's ``sql_test`` is a boolean SQL expression that is true for an offending row;
``threshold`` is the largest share of offending rows (in percent) that still passes. All
rules over one table are evaluated in a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOGUE_SCHEMA = ("rule_id bigint, name string, table_name string, dimension string, severity string, "
                    "sql_test string, threshold double")

# The default catalogue: row-level rules over the event log.
DEFAULT_RULES = [
    (1, "null_code", "ecommerce_events", "Completeness", "High", "category_code IS NULL", 35.0),
    (2, "null_brand", "ecommerce_events", "Completeness", "Medium", "brand IS NULL", 20.0),
    (3, "empty_session", "ecommerce_events", "Completeness", "High",
     "coalesce(length(user_session), 0) = 0", 0.5),
    (4, "unknown_type", "ecommerce_events", "Validity", "Critical",
     "NOT coalesce(event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'), false)", 0.0),
    (5, "negative_price", "ecommerce_events", "Validity", "Critical", "price < 0", 0.0),
    (6, "zero_price", "ecommerce_events", "Validity", "High", "price = 0", 0.5),
    (7, "future_time", "ecommerce_events", "Timeliness", "Medium",
     "event_time > timestamp'2024-04-01 00:00:00Z'", 0.1),
    (8, "bad_code", "ecommerce_events", "Validity", "Low",
     "category_code IS NOT NULL AND NOT category_code RLIKE '^[a-z0-9_]+(\\\\.[a-z0-9_]+)+$'", 1.0),
    (9, "missing_user", "ecommerce_events", "Completeness", "High", "user_id IS NULL", 0.1),
]


def default_catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_RULES, CATALOGUE_SCHEMA)


def evaluate_catalogue(rules: list[dict], tables: dict[str, DataFrame]) -> DataFrame:
    """One result row per rule: counts, percent and whether it is within its threshold.

    ``rules`` are catalogue rows (as dicts); the catalogue is small metadata read by the
    driver, while every table is scanned once by a fused aggregate of its rules.
    """
    by_table: dict[str, list[dict]] = {}
    for r in rules:
        by_table.setdefault(r["table_name"], []).append(r)
    parts = []
    for table, rs in by_table.items():
        aggs = [F.count(F.lit(1)).alias("n_all")]
        aggs += [F.count_if(F.coalesce(F.expr(r["sql_test"]), F.lit(False))).alias(f"r{i}") for i, r in enumerate(rs)]
        structs = [F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(r["name"]).alias("name"),
                            F.lit(table).alias("table_name"), F.lit(r["dimension"]).alias("dimension"),
                            F.lit(r["severity"]).alias("severity"), F.col(f"r{i}").alias("n_violations"),
                            F.col("n_all").alias("n_total"),
                            F.lit(r["threshold"]).cast("double").alias("threshold"))
                   for i, r in enumerate(rs)]
        parts.append(tables[table].agg(*aggs).select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.when(F.col("n_total") > 0, F.bround(F.col("n_violations") * F.lit(100.0) / F.col("n_total"), 4)) \
        .otherwise(F.lit(0.0))
    out = out.withColumn("pct", pct)
    return out.withColumn("passed", F.col("threshold").isNull() | (F.col("pct") <= F.col("threshold")))
