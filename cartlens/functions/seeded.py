"""Portable seeded draws: a uniform number in [0, 1) from MD5 of the seed and a row key.

The first 13 hex digits of ``md5('<seed>:<salt>:<key>')`` over 2**52 can be computed by any
engine, so draws do not depend on Spark's partitioning or random generators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import HASH_NULL, HASH_SEPARATOR


def seeded_uniform(seed: int, salt: str, *key: Column) -> Column:
    text = F.concat_ws(
        ":", F.lit(str(seed)), F.lit(salt),
        F.concat_ws(HASH_SEPARATOR, *[F.coalesce(k.cast("string"), F.lit(HASH_NULL)) for k in key]),
    )
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(float(2**52))

