"""Profile of the ZIPs that users live in, from the census, county and complaint feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.warehouse import zip5


def build_zip_profile(location: DataFrame, events: DataFrame, census: DataFrame, counties: DataFrame,
                      complaints: DataFrame) -> DataFrame:
    """Per five-digit ZIP: users, their views and purchases, latest census figures, main county and complaints nearby.

    The complaint feed masks the end of ZIPs, so complaints are those of the area with the same three first digits.
    """
    users = location.select(zip5("zip").alias("zip5"), "user_id").where("zip5 is not null").distinct()
    activity = events.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "view").alias("views"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    zips = users.join(activity, "user_id", "left").groupBy("zip5").agg(
        F.count("user_id").alias("n_users"), F.coalesce(F.sum("views"), F.lit(0)).alias("n_views"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("n_purchases"))
    minority = F.coalesce("pct_black", F.lit(0)) + F.coalesce("pct_hispanic", F.lit(0))
    latest = census.groupBy("zip5").agg(F.max(F.struct(
        F.col("year").alias("census_year"), "median_hh_income", minority.cast("decimal(6,2)").alias("pct_minority"))).alias("c"))
    county = counties.where("geoid is not null").groupBy(F.col("zip").alias("zip5")).agg(
        F.min(F.struct(-F.coalesce("res_ratio", F.lit(-1.0)), "geoid"))["geoid"].alias("county_geoid"))
    area = complaints.groupBy(F.substring("zip_code", 1, 3).alias("area")).agg(F.count(F.lit(1)).alias("complaints"))
    return (zips.join(latest, "zip5", "left").join(county, "zip5", "left")
            .join(area, F.substring("zip5", 1, 3) == F.col("area"), "left")
            .select("zip5", "n_users", "n_views", "n_purchases", "c.census_year", "c.median_hh_income", "c.pct_minority",
                    "county_geoid", F.coalesce("complaints", F.lit(0)).cast("long").alias("n_complaints_area")))
