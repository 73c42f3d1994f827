"""Jobs over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per input table. Files named ``<job>.sql`` beside
a module state the same result in SQL over the same tables, as a check of the job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``, or raise if the job has none."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
