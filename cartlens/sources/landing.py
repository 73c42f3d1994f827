"""Landing-zone readers and writers: typed event and overlay tables from landed files,
and a header-CSV export of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartlens.functions.timecols import utc_text
from cartlens.schemas import ECOMMERCE_EVENTS, USER_LOCATION

# Text forms of event times accepted when landed files carry times as text, once they end with an offset.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
                "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"'}


def scan_landing(spark: SparkSession, folder: str, glob: str, fmt: str, schema: StructType,
                 first_only: bool = False) -> DataFrame:
    """Read the files and folder tables of ``folder`` whose names match ``glob`` under a declared schema.

    CSV columns are found by their header, as text to be typed afterwards (see :func:`type_events`), and
    absent ones are NULL; Parquet is read under the schema directly. With ``first_only`` only the first
    file by name is read.
    """
    reader = spark.read.options(**CSV_OPTIONS) if fmt == "csv" else spark.read.schema(schema)
    df = reader.format(fmt).load(f"{folder.rstrip('/')}/{glob}")
    if first_only:
        first = df.select(F.min(F.col("_metadata.file_name"))).scalar()
        df = df.where(F.col("_metadata.file_name") == first)
    return df if fmt != "csv" else df.select(
        *[F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string").alias(name) for name in schema.names])


def parse_time(c: str) -> F.Column:
    """Text to UTC timestamp under the accepted formats; unreadable text becomes NULL.

    Text that names no offset, or ends with "UTC", is in UTC whatever the session's zone.
    """
    text = F.regexp_replace(F.col(c), r" UTC\z", "")
    text = F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)\z"), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TIME_FORMATS])


def type_events(df: DataFrame) -> DataFrame:
    """Cast landed event columns to the declared types; empty strings become NULL.

    Other values are kept exactly (no trimming, no change of case).
    """
    cols = []
    for f in ECOMMERCE_EVENTS.fields:
        c = F.col(f.name)
        src_type = df.schema[f.name].dataType
        if f.name == "event_time":
            c = parse_time(f.name) if isinstance(src_type, StringType) else c.cast("timestamp")
        elif isinstance(f.dataType, StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        else:
            c = c.try_cast(f.dataType) if isinstance(src_type, StringType) else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def type_overlay(df: DataFrame) -> DataFrame:
    """Overlay with ZIP kept as text exactly as given; absent columns are added as NULL."""
    cols = []
    for f in USER_LOCATION.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def events_as_text(events: DataFrame) -> DataFrame:
    """Event log with event_time as 'yyyy-MM-dd HH:mm:ss UTC' text (fractions truncated)."""
    return events.select(*[utc_text(c).alias(c) if c == "event_time" else F.col(c) for c in events.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV (no index column); spaces inside values are kept."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
