"""UTC calendar expressions that do not depend on the session time zone.

Days, hours and weeks are computed from epoch microseconds, so results are UTC whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import AS_OF, as_of_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ts_literal(value: datetime = AS_OF, plus_seconds: int = 0) -> Column:
    """An exact timestamp literal (folded by the optimizer, so it reaches scan filters)."""
    return F.timestamp_micros(F.lit(as_of_micros(value) + plus_seconds * MICROS_PER_SECOND))


def epoch_micros(c: Column | str) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def utc_unix_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of a timestamp."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(c: Column | str) -> Column:
    return F.date_from_unix_date(utc_unix_day(c))


def utc_hour_start(c: Column | str) -> Column:
    return F.timestamp_micros(F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_week_start(c: Column | str) -> Column:
    """The Monday (UTC date) of a timestamp's week; day 0 of the epoch is a Thursday."""
    d = utc_unix_day(c)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def utc_year(c: Column | str) -> Column:
    return F.year(utc_date(c))


def utc_text(c: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss UTC', fractions of a second truncated."""
    micros = epoch_micros(c)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    second_of_day = F.floor((micros - day * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")
    return F.when(
        micros.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.format_string(" %02d:%02d:%02d UTC", F.floor(second_of_day / 3600).cast("int"),
                            F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
                            F.pmod(second_of_day, F.lit(60))),
        ),
    )
