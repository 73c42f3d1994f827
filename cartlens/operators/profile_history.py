"""Column profiles of a growing log, as one mergeable row per day and column.

Rows that land later make further rows for the days they belong to. Merging those gives the same profile as one pass
over the whole log, up to the errors of the sketches, so stored days are never read from the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampType,
)

from cartlens.functions.timecols import utc_date

# 2**14 registers: a standard error below 1 %, and nearly exact small counts.
DISTINCT_PRECISION = 14
# Ranks are off by about 0.3 % of the rows at most.
RANK_PRECISION = 1000

DAY_PARTS = StructType([
    StructField("event_day", DateType()), StructField("column_name", StringType()), StructField("n_rows", LongType()),
    StructField("n_null", LongType()), StructField("distinct_values", BinaryType()), StructField("ranked_values", BinaryType()),
])


def _distinct_key(field: StructField) -> Column:
    """Text that is equal for equal values only; sketches skip empty text, so a letter comes first."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # negative zero equals zero
    return F.concat(F.lit("v"), value.cast("string"))


def day_parts(rows: DataFrame, medians: tuple[str, ...] = ("price",), ts: str = "event_time") -> DataFrame:
    """``DAY_PARTS`` of ``rows``: per UTC day of ``ts`` and column, counts and sketches. Rows without ``ts`` have no day.

    Columns in ``medians`` also get a sketch of their ranks, which leaves out NaN.
    """
    none = F.lit(None).cast("binary")
    columns = [F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(field.name).isNull()).alias("n_null"),
        F.hll_sketch_agg(_distinct_key(field), F.lit(DISTINCT_PRECISION)).alias("distinct_values"),
        (F.kll_sketch_agg_double(F.col(field.name).cast("double"), F.lit(RANK_PRECISION)) if field.name in medians else none)
        .alias("ranked_values")) for field in rows.schema.fields]
    days = rows.where(F.col(ts).isNotNull()).groupBy(utc_date(ts).alias("event_day")).agg(F.array(*columns).alias("columns"))
    return days.select("event_day", F.inline("columns"))


def merged_days(parts: DataFrame) -> DataFrame:
    """One row of ``DAY_PARTS`` per day and column."""
    return parts.groupBy("event_day", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
        F.hll_union_agg("distinct_values").alias("distinct_values"), F.kll_merge_agg_double("ranked_values").alias("ranked_values"))


def profile_history(parts: DataFrame) -> DataFrame:
    """Per day and column: rows, NULLs, distinct values of the day and of all days up to it, and the median if kept."""
    # One row per day in each window, whatever the size of the log.
    to_date = Window.partitionBy("column_name").orderBy("event_day")
    ranked = F.col("ranked_values")
    return merged_days(parts).select(
        "event_day", "column_name", "n_rows", "n_null", F.hll_sketch_estimate("distinct_values").alias("n_unique"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values").over(to_date)).alias("n_unique_to_date"),
        F.when(F.kll_sketch_get_n_double(ranked) > 0, F.kll_sketch_get_quantile_double(ranked, F.lit(0.5))).alias("median"))
