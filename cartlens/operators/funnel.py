"""Conversion funnels: event counts and view-based rates, overall and per key.

Counts use the event type exactly as given; repeated rows count and order within users
or sessions is ignored, so a rate can exceed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def type_counts(type_col: str = "event_type") -> list[Column]:
    t = F.col(type_col)
    return [
        F.count_if(t == "view").alias("n_views"),
        F.count_if(t == "cart").alias("n_carts"),
        F.count_if(t == "purchase").alias("n_purchases"),
    ]


def rate(num: str | Column, den: str | Column, digits: int | None = 4) -> Column:
    """num / den as a double, NULL on a zero or NULL denominator, optionally rounded half-even."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.when(d != 0, n.cast("double") / d.cast("double"))
    return F.bround(r, digits) if digits is not None else r


def overall_funnel(events: DataFrame) -> DataFrame:
    return events.agg(*type_counts()).select(
        "n_views", "n_carts", "n_purchases",
        rate("n_carts", "n_views").alias("cart_per_view"),
        rate("n_purchases", "n_carts").alias("purchase_per_cart"),
        rate("n_purchases", "n_views").alias("purchase_per_view"),
    )


def user_funnel(events: DataFrame) -> DataFrame:
    """Per non-NULL user: views, carts, purchases (zeros for users with other types only)."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*type_counts())


def session_funnel(events: DataFrame) -> DataFrame:
    """Per non-empty session value, compared exactly: counts and rates."""
    s = F.col("user_session")
    return (events.where(s.isNotNull() & (F.length(s) > 0)).groupBy("user_session")
            .agg(*type_counts())
            .select("user_session", "n_views", "n_carts", "n_purchases",
                    rate("n_carts", "n_views").alias("cart_per_view"),
                    rate("n_purchases", "n_views").alias("purchase_per_view")))
