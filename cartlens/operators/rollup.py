"""Purchase revenue over the category hierarchy with subtotals (ROLLUP)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import is_valid_code


def category_revenue(events: DataFrame) -> DataFrame:
    """Revenue and purchases per level-1/2/3 category prefix, with subtotals and a grand total.

    Deeper codes count under their first three levels; two-level codes have a NULL l3 at
    level 3. ``level`` is the number of grouped prefix levels (0 for the grand total).
    """
    buys = events.where((F.col("event_type") == "purchase") & (F.col("price") > 0)
                        & F.coalesce(is_valid_code(), F.lit(False)))
    parts = F.split(F.col("category_code"), r"\.")
    base = buys.select(F.element_at(parts, 1).alias("l1"), F.element_at(parts, 2).alias("l2"),
                       F.try_element_at(parts, F.lit(3)).alias("l3"),
                       F.col("price").cast("decimal(12,2)").alias("p"))
    agg = base.rollup("l1", "l2", "l3").agg(
        F.sum("p").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("n_purchases"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 7, 0).when(F.col("_g") == 3, 1).when(F.col("_g") == 1, 2)
             .otherwise(3)).cast("int")
    return agg.select(level.alias("level"), "l1", "l2", "l3", "revenue", "n_purchases")
