"""Clean a document table and pack it for training.

``STAGES`` names the steps in order; each takes ``(spark, docs, root)``, where ``root`` is the folder of the
given tables, and returns what the next one gets as ``docs`` after it was written and read again. All but the
last keep the columns of ``docs``. Rows are told apart by their place in the stored table, so null or repeated
IDs do no harm.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import jobs, languages, phrase_index, simhash, toxicity
from cartlens.llm.components import merged, stored
from cartlens.workspace import new_run_dir

_PLACE = "_place_in_table"
# Whole texts that Spark hands to Python at once. Its default of 10,000 suits short values.
TEXTS_AT_ONCE = 500


def _by_few_texts(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``stage`` with small Arrow batches; the setting stays, since the result is computed after the stage returns."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
        return stage(spark, docs, root)

    return run_stage


def _placed(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a number for each row, written once: numbered again, rows could get others."""
    return stored(docs.withColumn(_PLACE, F.monotonically_increasing_id()), f"{folder}/placed", compression="zstd")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go, and only those if no language is known."""
    model = languages.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(languages.language(spark, F.col("text"), model)["lang"] != languages.UNKNOWN)


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model of the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group whose 3-word-shingle fingerprints link at 3 bits or fewer."""
    folder = new_run_dir(spark, "simhash")
    placed = _placed(docs, folder)
    groups = simhash.near_duplicates(placed, folder, _PLACE, shingle_words=3, max_distance=3)
    first = groups.where(F.col(_PLACE) == F.col("component_id")).select(_PLACE)
    return placed.join(merged(first), _PLACE, "left_semi").drop(_PLACE)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents of which less than a twentieth lies in 13-word passages of benchmark items."""
    placed = _placed(docs, new_run_dir(spark, "placed"))
    index = phrase_index.stored_index(placed, new_run_dir(spark, "phrases"), _PLACE)
    found = phrase_index.contamination(index, spark.read.parquet(f"{root}/benchmark.parquet")).where("contaminated")
    return placed.join(merged(found.select(F.col("doc_id").alias(_PLACE))), _PLACE, "left_anti").drop(_PLACE)


STAGES = [(name, _by_few_texts(stage)) for name, stage in (
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", jobs.packed),
)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; returns the packed pieces."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"{folder}/{number}")
    return docs
