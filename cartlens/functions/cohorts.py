"""Minority-share cohorts: right-closed tiers, left-closed tiers and a split at a cut."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import RIGHT_CLOSED_TIERS, SPLIT_CUT, SPLIT_GROUP_HIGH, SPLIT_GROUP_LOW


def tier_label(share: str = "pct_minority", tiers=RIGHT_CLOSED_TIERS) -> Column:
    """Tier of a share under ``lower < s <= upper`` bins; NULL outside every bin."""
    expr = None
    for label, _, lower, upper in tiers:
        cond = (F.col(share) > F.lit(lower)) & (F.col(share) <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tier_order(share: str = "pct_minority", tiers=RIGHT_CLOSED_TIERS) -> Column:
    expr = None
    for _, order, lower, upper in tiers:
        cond = (F.col(share) > F.lit(lower)) & (F.col(share) <= F.lit(upper))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def left_closed_tier(share: str = "pct_minority", cuts=(0.30, 0.60)) -> Column:
    """Tier 0 below the first cut, 1 up to the second, 2 from it; NULL for NULL."""
    s = F.col(share)
    return (F.when(s < F.lit(cuts[0]), 0).when(s < F.lit(cuts[1]), 1)
            .when(s.isNotNull(), 2)).cast("int")


def is_high_split(share: str = "pct_minority", cut: float = SPLIT_CUT) -> Column:
    """True when the share is strictly above the cut; NULL counts as not high."""
    return F.coalesce(F.col(share) > F.lit(cut), F.lit(False))


def split_group(share: str = "pct_minority", cut: float = SPLIT_CUT) -> Column:
    return F.when(is_high_split(share, cut), F.lit(SPLIT_GROUP_HIGH)).otherwise(F.lit(SPLIT_GROUP_LOW))
