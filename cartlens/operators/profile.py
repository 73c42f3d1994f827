"""Table summaries: row and key counts, per-column profiles and value frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType

NUMERIC_TYPES = (LongType, IntegerType, ShortType, DoubleType, FloatType, DecimalType)


def dataset_summary(events: DataFrame) -> DataFrame:
    """Row count (repeats included), distinct non-NULL users and products."""
    return events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
    )


def _mean(field) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (LongType, IntegerType, ShortType)):
        # Exact decimal sum, so large IDs do not lose digits before rounding.
        return F.avg(c.cast("decimal(20,0)")).cast("double")
    return F.avg(c.cast("double"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """column_name, n_unique: exact distinct non-NULL values of every column.

    One aggregation per column reads only that column and shuffles only its distinct
    values; a single aggregate with several exact distinct counts would instead expand
    every row once per column before the shuffle.
    """
    parts = [df.where(F.col(c).isNotNull()).select(c).distinct().agg(F.count(F.lit(1)).alias("n_unique"))
             .select(F.lit(c).alias("column_name"), F.col("n_unique").cast("bigint")) for c in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str, approximate: bool = False) -> DataFrame:
    """One row per column: dtype, NULL count and share, distinct count, numeric min/max/mean.

    NULL counts and numeric statistics come from one aggregation over the table; exact
    distinct counts from :func:`distinct_counts`, or with ``approximate`` from
    :func:`approximate_distinct_counts`.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_null_{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            aggs.append(F.min(c).cast("double").alias(f"min_{i}"))
            aggs.append(F.max(c).cast("double").alias(f"max_{i}"))
            aggs.append(_mean(f).alias(f"mean_{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"n_null_{i}").cast("bigint").alias("n_null"),
            (F.col(f"min_{i}") if numeric else F.lit(None).cast("double")).alias("min"),
            (F.col(f"max_{i}") if numeric else F.lit(None).cast("double")).alias("max"),
            (F.bround(F.col(f"mean_{i}"), 2) if numeric else F.lit(None).cast("double")).alias("mean"),
        ))
    long = wide.select("n_rows", F.inline(F.array(*rows)))
    distinct = approximate_distinct_counts(df) if approximate else distinct_counts(df)
    # One row per column on each side.
    long = long.join(F.broadcast(distinct), "column_name", "inner")
    pct = F.when(F.col("n_rows") > 0,
                 F.bround(F.col("n_null") * F.lit(100.0) / F.col("n_rows"), 2)).otherwise(F.lit(0.0))
    return long.select(
        F.lit(table_name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"),
        "column_name", "dtype", "n_null", pct.alias("pct_null"), "n_unique", "min", "max", "mean",
    )


def approximate_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """column_name, n_unique: estimates from one HyperLogLog sketch per column, all in one pass.

    A sketch has 2**precision registers; at 14 its standard error is below 1%, and small counts are nearly exact.
    """
    # Sketches skip empty text, so every value gets a letter before it.
    estimates = [F.struct(F.lit(c).alias("column_name"), F.hll_sketch_estimate(F.hll_sketch_agg(
        F.concat(F.lit("v"), F.col(c).cast("string")), F.lit(precision))).alias("n_unique")) for c in df.columns]
    return df.agg(F.array(*estimates).alias("all")).select(F.inline("all"))


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value, ranked largest first, ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    # The window runs over one row per distinct value, not over the table.
    order = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def select_events(df: DataFrame, types=None, where=None, columns=None, required=None) -> DataFrame:
    """Projection and filters: event types (exact), an extra predicate, required non-NULL columns."""
    out = df
    if types is not None:
        out = out.where(F.col("event_type").isin(*types))
    if where is not None:
        out = out.where(where)
    if required:
        out = out.dropna(subset=list(required))
    return out.select(*columns) if columns else out
