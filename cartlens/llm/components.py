"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps and lost executors never compute it again."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(df: DataFrame) -> DataFrame:
    """``df`` for joins that shuffle both sides.

    Spark judges a table by its compressed files, not by the rows made from them, and would collect millions of
    rows on the driver to broadcast them.
    """
    return df.hint("merge")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``links(a, b)``, as rows ``(node, root)``.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then
    itself and its smaller ones, to its smallest neighbour. Each step is one grouped minimum and
    one join, so a node with many links is pre-aggregated and its join can be split. Every round
    is written to ``folder``. Links with a null end and links of a node to itself are ignored;
    a node without other links is not in the result.
    """
    kept = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), f"{folder}/links-0")
    before, turn = None, 0
    while (now := _signature(kept)) != before:
        before, turn = now, turn + 1
        both = kept.unionByName(kept.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("low")).select(
            F.col("node").alias("root"), F.least("node", "low").alias("low"))
        large = kept.join(merged(nearest), "root").select("node", F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(merged(lowest), "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("low").alias("root")).distinct()
        kept = stored(small, f"{folder}/links-{turn}")
    return kept
