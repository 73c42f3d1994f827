"""Declared schemas of the landed tables.

Tables are read under these schemas instead of inferring types, so a ZIP stays text
and IDs beyond int32 stay ``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ECOMMERCE_EVENTS = _schema(
    ("event_time", TimestampType()), ("event_type", StringType()), ("product_id", LongType()),
    ("category_id", LongType()), ("category_code", StringType()), ("brand", StringType()),
    ("price", DoubleType()), ("user_id", LongType()), ("user_session", StringType()),
)
EVENT_COLUMNS = tuple(ECOMMERCE_EVENTS.fieldNames())

USER_LOCATION = _schema(
    ("user_id", LongType()), ("zip", StringType()), ("pct_minority", DoubleType()),
    ("median_income", IntegerType()),
)

ZIP_REFERENCE = _schema(
    ("zip", StringType()), ("city", StringType()), ("state_code", StringType()),
    ("median_income", IntegerType()), ("pct_minority", DoubleType()),
)

PRODUCT_CATALOGUE = _schema(
    ("product_id", LongType()), ("sku", StringType()), ("category_id", LongType()),
    ("category_code", StringType()), ("brand", StringType()), ("base_price", DoubleType()),
    ("listed_at", TimestampType()),
)

USER_ACCOUNTS = _schema(
    ("user_id", LongType()), ("email", StringType()), ("full_name", StringType()),
    ("phone", StringType()), ("signup_date", DateType()), ("created_at", TimestampType()),
    ("erasure_requested_at", TimestampType()),
)

ADDRESS_OBSERVATIONS = _schema(
    ("obs_id", LongType()), ("user_id", LongType()), ("zip", StringType()),
    ("observed_at", TimestampType()), ("source", StringType()),
)

MODEL_VERSIONS = _schema(
    ("model_version_id", LongType()), ("version_string", StringType()),
    ("deployed_at", TimestampType()), ("retired_at", TimestampType()), ("notes", StringType()),
)

RECOMMENDATIONS = _schema(
    ("rec_id", LongType()), ("user_id", LongType()), ("session_uuid", StringType()),
    ("product_id", LongType()), ("model_version_id", LongType()),
    ("rec_timestamp", TimestampType()), ("rank", ShortType()), ("score", FloatType()),
)

FEATURE_SNAPSHOTS = _schema(
    ("snapshot_id", LongType()), ("rec_id", LongType()), ("feature_name", StringType()),
    ("feature_value", StringType()),
)

CONSENT_LOG = _schema(
    ("consent_id", LongType()), ("user_id", LongType()), ("consent_type", StringType()),
    ("granted", BooleanType()), ("ts", TimestampType()), ("source", StringType()),
)

AUDIT_ENTRIES = _schema(
    ("event_id", LongType()), ("actor", StringType()), ("action", StringType()),
    ("object_type", StringType()), ("object_id", StringType()), ("payload", StringType()),
    ("ts", TimestampType()),
)

FEED_PAYLOADS = _schema(
    ("file_name", StringType()), ("feed", StringType()), ("fetched_at", TimestampType()),
    ("body", StringType()),
)

TABLES = {
    "ecommerce_events": ECOMMERCE_EVENTS,
    "user_location": USER_LOCATION,
    "zip_reference": ZIP_REFERENCE,
    "product_catalogue": PRODUCT_CATALOGUE,
    "user_accounts": USER_ACCOUNTS,
    "address_observations": ADDRESS_OBSERVATIONS,
    "model_versions": MODEL_VERSIONS,
    "recommendations": RECOMMENDATIONS,
    "feature_snapshots": FEATURE_SNAPSHOTS,
    "consent_log": CONSENT_LOG,
    "audit_entries": AUDIT_ENTRIES,
    "feed_payloads": FEED_PAYLOADS,
}
