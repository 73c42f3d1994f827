"""Constants shared by the operators: vocabularies, patterns, cut-offs and tier edges."""

from __future__ import annotations

from datetime import datetime, timezone

# The four event types the collector is allowed to send.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# A valid category path: two or more lower-case segments joined by dots.
CATEGORY_CODE_PATTERN = r"^[a-z0-9_]+(\.[a-z0-9_]+)+\z"

# Deepest category path the warehouse's category tree accepts.
MAX_CATEGORY_LEVEL = 5

# A session UUID after trimming and lower-casing: 8-4-4-4-12 hex digits.
UUID_LOWER_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# The same, accepting hex digits of either case (used without normalising).
UUID_ANY_CASE_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# E-mail format check of the user table.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Five-digit ZIP format check.
ZIP5_PATTERN = r"^[0-9]{5}\z"

# Geographic feature names a model may not use (exact, case-sensitive).
BLOCKED_GEO_FEATURES = (
    "zip", "zip5", "zip_code", "city", "state", "lat", "lng",
    "longitude", "latitude", "region_id", "neighborhood",
)

# Consent type that allows personalised recommendations.
PERSONALISED_RECS = "personalised_recs"

# Reporting cut-off of the event month, and how far ahead a fact may be dated.
AS_OF = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)
FUTURE_TOLERANCE_SECONDS = 300

# Minority-share tiers, closed on the right: (label, order, lower exclusive, upper inclusive).
RIGHT_CLOSED_TIERS = (
    ("low(<30%)", 0, -0.01, 0.30),
    ("mid(30-60%)", 1, 0.30, 0.60),
    ("high(>60%)", 2, 0.60, 1.01),
)
# Minority-share cut of the two-cohort split: above it is the high cohort.
SPLIT_CUT = 0.5
SPLIT_GROUP_HIGH = "minority>50"
SPLIT_GROUP_LOW = "minority<=50"

# Pass thresholds for disparate impact in reports and in the deployment gate.
DI_REPORT_THRESHOLD = 0.80
DI_GATE_THRESHOLD = 0.85
# Thresholds of the fairness metric table: the ratios of conversion and of recommended purchases must reach theirs;
# the divergence and the ratio of viewed prices must not exceed theirs.
METRIC_THRESHOLDS = {"disparate_impact_v2p": DI_GATE_THRESHOLD, "equal_opportunity": 0.80, "exposure_kl_div": 0.10,
                     "price_exposure_ratio": 1.25}

# Separator and NULL marker of the text that idempotency and row hashes are taken over.
HASH_SEPARATOR = "\u001f"
HASH_NULL = "\\N"

# Default seed of the seeded draws.
DEFAULT_SEED = 42


def as_of_micros(as_of: datetime = AS_OF) -> int:
    """Epoch microseconds of an aware datetime."""
    return int(round(as_of.timestamp() * 1_000_000))
