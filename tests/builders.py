"""Small hand-made inputs for operator tests.

All rows are made up for the tests; times are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cartlens.schemas import ECOMMERCE_EVENTS, USER_LOCATION

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
SESSION = "0e79c1b9-9839-4a4a-9be2-937bdb1f1fa8"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def event(t=0.0, etype="view", product=1, category=10, code="a.b", brand="x", price=1.0, user=1,
          session=SESSION):
    return (at(t) if isinstance(t, (int, float)) else t, etype, product, category, code, brand, price, user, session)


def events(spark, rows):
    return spark.createDataFrame(rows, ECOMMERCE_EVENTS)


def overlay(spark, rows):
    return spark.createDataFrame(rows, USER_LOCATION)


def utc(value):
    """A collected (session-zone UTC, naive) timestamp as an aware UTC datetime."""
    if value is None or value.tzinfo is not None:
        return value
    return value.replace(tzinfo=timezone.utc)
