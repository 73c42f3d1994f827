"""cartlens: clickstream analytics, data-quality and fairness auditing on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions; jobs in :mod:`cartlens.plans` read whole tables from a folder of Parquet
files and compose the operators.
"""

__all__ = ["config", "schemas"]
