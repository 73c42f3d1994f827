"""Flatten landed API responses (stored as JSON text per file) into typed tables.

Each payload row is one landed file; the JSON is decoded with ``from_json`` under a fixed
schema, so a malformed or error body yields no rows instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLAINT_FIELDS = ("complaint_id", "date_received", "product", "issue", "state", "zip_code",
                    "company_response", "narrative")
COMPLAINT_SCHEMA = (
    "struct<hits: struct<hits: array<struct<_source: struct<"
    + ", ".join(f"{f}: string" for f in COMPLAINT_FIELDS) + ">>>>>"
)
ZIP_COUNTY_SCHEMA = (
    "struct<data: struct<results: array<struct<zip: string, geoid: string, res_ratio: double, "
    "bus_ratio: double, tot_ratio: double, city: string, state: string>>>>"
)

# Census header names of the variables a census row carries.
CENSUS_COLUMNS = {
    "zcta": "ZCTA", "pop": "POP_TOTAL", "income": "INCOME_MEDIAN",
    "white": "RACE_WHITE", "black": "RACE_BLACK", "hispanic": "ETH_HISPANIC",
}


def _feed(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.where(F.col("feed") == feed)


def flatten_complaints(payloads: DataFrame) -> DataFrame:
    """One row per ``hits.hits[]`` element that has a ``_source``, across all files."""
    parsed = _feed(payloads, "complaints").select(
        "file_name", F.from_json("body", COMPLAINT_SCHEMA).alias("j"))
    hits = parsed.select("file_name", F.explode_outer("j.hits.hits").alias("h")).where(
        F.col("h._source").isNotNull())
    cols = [F.col(f"h._source.{f}").alias(f) for f in COMPLAINT_FIELDS]
    out = hits.select("file_name", *cols)
    return out.withColumn("date_received",
                          F.to_date(F.try_to_timestamp(F.col("date_received"), F.lit("yyyy-MM-dd"))))


def flatten_zip_county(payloads: DataFrame) -> DataFrame:
    """One row per ``data.results[]`` element; a ZIP spanning two counties gives two rows."""
    parsed = _feed(payloads, "zip_county").select(
        "file_name", F.from_json("body", ZIP_COUNTY_SCHEMA).alias("j"))
    return (parsed.select("file_name", F.explode("j.data.results").alias("r"))
            .select("file_name", "r.zip", "r.geoid", "r.res_ratio", "r.bus_ratio", "r.tot_ratio",
                    "r.city", "r.state"))


def _non_negative_int(c) -> F.Column:
    v = c.try_cast("int")
    return F.when(v >= 0, v)


def _pct(part, total) -> F.Column:
    raw = F.lit(100) * part.cast("decimal(20,0)") / total.cast("decimal(20,0)")
    return F.when(total > 0, F.round(raw, 2).try_cast("decimal(5,2)"))


def flatten_census(payloads: DataFrame) -> DataFrame:
    """One typed row per (ZCTA, year) from arrays of string arrays with a header row.

    Cells are found by header name; counts that are NULL, not integers or negative are
    NULL; percentages are 100 * count / population rounded half up to 2 dp.
    """
    parsed = _feed(payloads, "census_acs").select(
        F.regexp_extract("file_name", r"(\d{4})", 1).cast("smallint").alias("year"),
        F.from_json("body", "array<array<string>>").alias("a"))
    rows = parsed.select("year", F.element_at("a", 1).alias("header"),
                         F.posexplode("a").alias("pos", "row")).where(F.col("pos") > 0)
    # A row shorter than the header lacks its last cells.
    values = F.transform("header", lambda _, i: F.get("row", i))
    cells = rows.select("year", F.map_from_arrays("header", values).alias("m"))
    pop = _non_negative_int(F.col("m")[CENSUS_COLUMNS["pop"]])
    out = cells.select(
        F.col("m")[CENSUS_COLUMNS["zcta"]].alias("zip5"), "year",
        pop.alias("total_pop"),
        _non_negative_int(F.col("m")[CENSUS_COLUMNS["income"]]).alias("median_hh_income"),
        F.col("m")[CENSUS_COLUMNS["white"]].try_cast("int").alias("_white"),
        F.col("m")[CENSUS_COLUMNS["black"]].try_cast("int").alias("_black"),
        F.col("m")[CENSUS_COLUMNS["hispanic"]].try_cast("int").alias("_hispanic"),
    )
    return out.select(
        "zip5", "year", "total_pop", "median_hh_income",
        _pct(F.col("_white"), F.col("total_pop")).alias("pct_white"),
        _pct(F.col("_black"), F.col("total_pop")).alias("pct_black"),
        _pct(F.col("_hispanic"), F.col("total_pop")).alias("pct_hispanic"),
    )
