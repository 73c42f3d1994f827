"""Near-duplicate documents by SimHash, found with covering bit masks.

For a radius r, 2**(r+1) - 1 masks keep about half of the 64 bits each. The bits are dealt to the
non-zero vectors of r + 1 bits and a mask keeps those whose vector has an odd overlap with its own
number. Any r differing bits leave some mask that keeps none of them, so every pair within the
radius agrees under at least one mask: no pair is missed, and equal masked values are rare else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components, merged, stored

BITS = 64
SEED = 42
# Fingerprints that agree under a mask are compared with each other up to this number; a larger
# group is linked through common neighbours instead, with the same result.
COMPARED_AT_ONCE = 1000
_BLOCK = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one keeps none of any ``radius`` bits."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if (number & (bit % vectors + 1)).bit_count() % 2)
            for number in range(1, vectors + 1)]


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """The bits that are set in over half of the hashes of a text's word shingles; 0 without words."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle_words: int = 3):
    """Column: the fingerprint of ``text`` as a signed 64-bit number; a null text has no words."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(text_fingerprint(t.as_py() or "", shingle_words)) for t in texts], pa.int64())

    return of(text)


def _links_within(groups: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint of a group to the smallest that it reaches inside the group."""
    for batch in groups:
        ends, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for members in batch.column("members"):
            prints = np.sort(members.values.to_numpy())
            near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= radius
            root, old = np.arange(len(prints)), None
            while not np.array_equal(root, old):
                old, root = root, np.where(near, root, len(prints)).min(axis=1)
            moved = root != np.arange(len(prints))
            ends.append(prints[moved])
            roots.append(prints[root[moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ends)), pa.array(np.concatenate(roots))], ["a", "b"])


def _links_by_neighbours(crowd: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links of groups of any size, with work in proportion to their members.

    A value is near a fingerprint if they differ in at most radius // 2 bits, and far in at most the
    rest of the radius. Fingerprints near and far from one value are within the radius, and every pair
    within the radius has such a value between them. The smallest near one stands for all of them.
    """
    spark = crowd.sparkSession
    near = radius // 2
    steps = []
    for table, mask in enumerate(masks):
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        reached, last = {0: 0}, [0]
        for distance in range(1, radius - near + 1):
            last = sorted({value ^ bit for value in last for bit in free} - reached.keys())
            reached.update(dict.fromkeys(last, distance))
        steps += [(table, _signed(value), distance) for value, distance in reached.items()]
    around = crowd.join(F.broadcast(spark.createDataFrame(steps, "table int, step long, distance int")), "table") \
        .select("fingerprint", "distance", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("between"))
    lowest = around.where(F.col("distance") <= near).groupBy("between").agg(F.min("fingerprint").alias("b"))
    return around.join(merged(lowest), "between").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, radius: int = 3, compared_at_once: int = COMPARED_AT_ONCE) -> DataFrame:
    """Links ``(a, b)`` that join distinct ``prints(fingerprint)`` exactly as all pairs within ``radius`` would."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(masks)])
    masked = prints.select("fingerprint", F.explode(tables).alias("m")).select("fingerprint", "m.table", "m.key")
    sizes = masked.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = masked.join(merged(sizes), ["table", "key"])
    groups = shared.where(F.col("size") <= compared_at_once).groupBy("table", "key").agg(
        F.collect_list("fingerprint").alias("members")).select("members")
    small = groups.mapInArrow(lambda batches: _links_within(batches, radius), "a long, b long")
    return small.unionByName(_links_by_neighbours(shared.where(F.col("size") > compared_at_once), masks, radius))


def near_duplicates(docs: DataFrame, folder: str, id_column: str = "doc_id", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """Rows ``(<id_column>, fingerprint, component_id)``, one per row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits; ``component_id`` is
    the smallest ID reachable by links. Only distinct fingerprints are compared, so copies cost nothing.
    Texts without words, null ones too, share fingerprint 0. A null ID is never the smallest; a group
    of null IDs only has a null component. ``folder`` takes the fingerprints and links between steps.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                    f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance), folder)
    classes = distinct.join(merged(roots.withColumnRenamed("node", "fingerprint")), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = classes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    members = classes.join(merged(lowest), "root").select("fingerprint", "component_id")
    return prints.join(merged(members), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
