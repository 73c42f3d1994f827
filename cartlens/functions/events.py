"""Expressions over event rows: normalised session, idempotency hash, row hash, validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import (
    CATEGORY_CODE_PATTERN, EVENT_TYPES, HASH_NULL, HASH_SEPARATOR, UUID_LOWER_PATTERN,
)
from cartlens.schemas import EVENT_COLUMNS


def normalized_session(c: str = "user_session") -> Column:
    """Session text trimmed of spaces and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def is_valid_session(c: str = "user_session") -> Column:
    """True when the normalised session is an 8-4-4-4-12 hex UUID; False for NULL."""
    return F.coalesce(normalized_session(c).rlike(UUID_LOWER_PATTERN), F.lit(False))


def is_known_type(c: str = "event_type") -> Column:
    """True for the four allowed types, compared exactly; False for NULL."""
    return F.coalesce(F.col(c).isin(*EVENT_TYPES), F.lit(False))


def is_valid_code(c: str = "category_code") -> Column:
    """True when a code is a well-formed dotted path; NULL for a NULL code."""
    return F.col(c).rlike(CATEGORY_CODE_PATTERN)


def _field(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(HASH_NULL))


def hash_text(*fields: Column) -> Column:
    return F.concat_ws(HASH_SEPARATOR, *[_field(f) for f in fields])


def event_hash(time_col: str = "event_time", session_col: str = "user_session",
               product_col: str = "product_id", type_col: str = "event_type") -> Column:
    """SHA-256 idempotency key of epoch micros, normalised session, product and type."""
    return F.sha2(hash_text(F.unix_micros(F.col(time_col)), normalized_session(session_col),
                            F.col(product_col), F.col(type_col)), 256)


def plain_decimal(number: Column) -> Column:
    """The shortest decimal of a double, written out: 10000000.0 and 0.0001 instead of 1.0E7 and 1.0E-4."""
    text = number.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    whole = F.substring(F.rpad(digits, 400, "0"), F.lit(1), exponent + 1)
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(text.contains("E"), F.concat(F.when(number < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))) \
        .otherwise(text)


def row_pk(columns: tuple[str, ...] = EVENT_COLUMNS, time_cols: tuple[str, ...] = ("event_time",),
           double_cols: tuple[str, ...] = ("price",)) -> Column:
    """SHA-256 of every column as text; times as epoch micros, doubles as plain decimals in shortest form."""
    parts = []
    for name in columns:
        c = F.col(name)
        parts.append(F.unix_micros(c) if name in time_cols else plain_decimal(c) if name in double_cols else c)
    return F.sha2(hash_text(*parts), 256)
