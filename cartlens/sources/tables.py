"""Read the landed Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known tables are read under their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ecommerce_events")


def read_user_location(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_location")
