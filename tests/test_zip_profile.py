"""ZIP profiles from small tables made up for the test."""

from decimal import Decimal

from cartlens.operators.zips import build_zip_profile
from tests.builders import event, events, overlay


def test_profile_joins_all_feeds_and_keeps_zips_without_any(spark):
    location = overlay(spark, [(1, " 2134", .1, 1), (1, "02134", .1, 1), (2, "02134", .1, 1), (3, "90210", .1, 1), (4, "x", .1, 1)])
    log = events(spark, [event(user=1), event(user=1), event(user=2, etype="purchase"), event(user=2, etype="View"), event(user=9)])
    census = spark.createDataFrame(
        [("02134", 2022, 10, Decimal(1), Decimal(2)), ("02134", 2023, 20, None, Decimal(5))],
        "zip5 string, year smallint, median_hh_income int, pct_black decimal(5,2), pct_hispanic decimal(5,2)")
    counties = spark.createDataFrame([("02134", "c", .5), ("02134", "b", .5), ("02134", "a", .1), ("02134", "0", None)],
                                     "zip string, geoid string, res_ratio double")
    complaints = spark.createDataFrame([("021XX",), ("02199",), ("100XX",), (None,)], "zip_code string")
    got = sorted(tuple(r) for r in build_zip_profile(location, log, census, counties, complaints).collect())
    assert got == [("02134", 2, 2, 1, 2023, 20, Decimal("5.00"), "b", 2), ("90210", 1, 0, 0, None, None, None, None, 0)]
