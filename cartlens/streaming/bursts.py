"""Bursts, runs of events of one key whose neighbours in time are less than a gap apart.

They are merged inside UTC days, so that one busy key is spread over many tasks and a merge reads
nothing but the days at hand; bursts that go on past midnight are joined when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BURST_GAP_SECONDS = 2.0


def _apart(start: Column, end_before: Column, seconds: float) -> Column:
    """Whether a burst begins ``seconds`` or more after the end of those before it; true for a first one."""
    return F.coalesce(F.unix_micros(start) - F.unix_micros(end_before) >= F.lit(int(seconds * 1_000_000)), F.lit(True))


def merge_bursts(bursts: DataFrame, keys: list[str], seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Bring together bursts ``(*keys, day, burst_start, burst_end, n_events)`` of one key and day that touch."""
    in_day = Window.partitionBy(*keys, "day").orderBy("burst_start")
    before = F.max("burst_end").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = bursts.withColumn("_begins", _apart(F.col("burst_start"), before, seconds).cast("int"))
    numbered = begins.withColumn("_burst", F.sum("_begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "day", "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("n_events").alias("n_events")).drop("_burst")


def join_days(bursts: DataFrame, keys: list[str], seconds: float = BURST_GAP_SECONDS) -> DataFrame:
    """Join merged bursts across midnight, over any number of days; one row per burst, without its day."""
    days = bursts.groupBy(*keys, "day").agg(
        F.min("burst_start").alias("_first"), F.max("burst_start").alias("_last"), F.max("burst_end").alias("_end"))
    across = Window.partitionBy(*keys).orderBy("day")
    days = days.withColumn("_new", _apart(F.col("_first"), F.lag("_end").over(across), seconds))
    # Where the last burst of a day began, unless it is the first one and began on an earlier day.
    began = F.when(F.col("_new") | (F.col("_first") < F.col("_last")), F.col("_last"))
    earlier = F.last(began, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    joined = days.withColumn("_earlier", earlier).where(~F.col("_new")).select(
        *keys, "day", F.col("_first").alias("burst_start"), "_earlier")
    return (bursts.join(joined, [*keys, "day", "burst_start"], "left")
            .groupBy(*keys, F.coalesce("_earlier", "burst_start").alias("burst_start"))
            .agg(F.max("burst_end").alias("burst_end"), F.sum("n_events").alias("n_events")))
