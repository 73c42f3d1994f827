"""Jobs over the text tables: each takes ``(spark, root)``, reads whole tables of ``root`` and returns one result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    alignment, languages, ngrams, packing, phrase_index, secretscan, simhash, tokencounts, toxicity, vectorlinks, warc, whitening,
)
from cartlens.workspace import new_run_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 3-word-shingle fingerprints differ in at most 3 of 64 bits."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), new_run_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of each document that lie in a 13-word passage of a benchmark item."""
    index = phrase_index.stored_index(_read(spark, root, "documents"), new_run_dir(spark, "phrases"))
    return phrase_index.contamination(index, _read(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed(spark: SparkSession, docs: DataFrame, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of 1,024 byte-level BPE tokens; one row per piece with its IDs and their checksum."""
    pieces = packing.pack(docs, _vocabulary("byte_bpe_50k.json", tokenizer_dir), new_run_dir(spark, "packing"))
    return pieces.withColumns({"length": (F.length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents; one row per piece with a checksum of its token IDs."""
    return packed(spark, _read(spark, root, "documents"), root).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _vocabulary(name: str, tokenizer_dir: str | None) -> bytes:
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count bytes and SentencePiece tokens of each document and flag those over 4,096 tokens."""
    model = _vocabulary("piece_bpe_32k.model", tokenizer_dir)
    return _read(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokencounts.token_count(spark, F.col("text"), model).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > 4096)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, store equal payloads once, and list the records as read back from the archives."""
    paths = warc.write_archives(_read(spark, root, "pages"), new_run_dir(spark, "warc"))
    return warc.read_archives(spark, paths, payloads=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's ID falls in the part that models don't learn from; a null ID never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of each document with a model learned from three quarters of the labelled ones."""
    docs = _read(spark, root, "documents")
    model = languages.fit(docs.where(~_held_out(4, 2)))
    return docs.select("doc_id", _held_out(4, 2).alias("held_out"),
                       languages.language(spark, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of each document with a model learned from four fifths of the labels."""
    docs = _read(spark, root, "documents")
    model = toxicity.fit(docs, _read(spark, root, "labels").where(~_held_out(5, 0)))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"),
                       toxicity.toxicity(spark, F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of 0.93 or more and keep one of each linked group."""
    return vectorlinks.near_duplicates(_read(spark, root, "embeddings"), new_run_dir(spark, "vectors"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Score each document with a language model of all documents but one in seven, beside a single-word baseline."""
    docs = _read(spark, root, "documents")
    model = ngrams.train(docs.where(~_held_out(7, 2)), new_run_dir(spark, "ngrams"))
    return docs.select("doc_id", _held_out(7, 2).alias("held_out"), ngrams.score(spark, F.col("text"), model).alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(int(model.tables["words"].sums[0])).cast("long").alias("train_tokens"),
        F.col("s.base").alias("base_score"), "s.score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings onto the 32 leading axes of their covariance; one row per vector and axis."""
    return whitening.whiten(_read(spark, root, "embeddings"), new_run_dir(spark, "whitening"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and SentencePiece tokens of each document and count how usual their links are."""
    folder = new_run_dir(spark, "alignment")
    texts = alignment.align(_read(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir),
                            _vocabulary("piece_bpe_32k.model", tokenizer_dir), folder)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.usualness(texts, folder, "doc_id", "n_a", "n_b", "n_groups", digest).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """List the places of credentials and random-looking strings in each document."""
    docs = _read(spark, root, "documents")
    found = secretscan.scan(docs, secretscan.fit(secretscan.labelled_strings(docs)))
    count = lambda kind: F.size(secretscan.of_kinds("secrets", kind)).cast("long").alias(f"n_{kind}")
    known = secretscan.of_kinds("secrets", "assign", "access", "hex")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secretscan.described(known), 256).alias("base_sha256"), secretscan.described(F.col("secrets")).alias("spans"))
