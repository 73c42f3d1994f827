"""Pack token IDs of documents into training sequences of one length.

Each task keeps a fixed number of open sequences. A document goes where it leaves the least room;
if it fits nowhere, its beginning fills the fullest one, which is then done. What is still open when
tasks end is laid end to end over all tasks and cut into the last sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.bytebpe import ByteEncoder
from cartlens.llm.components import stored

LENGTH = 1024
OPEN_SEQUENCES = 16
END_OF_DOCUMENT = 0
_ROWS = 4096

PIECE = "doc_id {id}, start long, ids binary, doc_tokens long, sequence_id long, offset long, done boolean"
# Sequences that merge what tasks left over are numbered behind those of all tasks.
_MERGED = (2**31 - 1) << 32


class Packer:
    """Packs documents one by one; holds at most ``places`` unfinished sequences."""

    def __init__(self, length: int, places: int, first_id: int):
        self.length, self.places, self.next_id = length, places, first_id
        self.open: list[list] = []  # [tokens so far, sequence ID, pieces]

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Take one document; yield the pieces of every sequence that becomes full."""
        start, total = 0, len(ids)
        while start < total:
            rest = total - start
            fits = [window for window in self.open if self.length - window[0] >= rest]
            if rest < self.length and fits:
                window = max(fits, key=lambda w: w[0])
            elif rest >= self.length or len(self.open) < self.places:
                window = [0, self.next_id, []]
                self.next_id += 1
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w[0])
            taken = min(rest, self.length - window[0])
            window[2].append((doc_id, start, ids[start:start + taken], total, window[1], window[0]))
            window[0] += taken
            start += taken
            if window[0] == self.length:
                self.open.remove(window)
                yield from window[2]


def _pack(batches: Iterator[pa.RecordBatch], file: bytes, kind: pa.DataType, length: int,
          places: int) -> Iterator[pa.RecordBatch]:
    encoder = ByteEncoder(file)
    packer = Packer(length, places, TaskContext.get().partitionId() << 32)

    def batch_of(pieces: list[tuple], done: bool) -> pa.RecordBatch:
        doc_ids, starts, ids, totals, sequences, offsets = zip(*pieces)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, kind), pa.array(starts, pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids]),
             pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
             pa.array([done] * len(pieces))],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "done"])

    full: list[tuple] = []
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids = np.append(encoder.ids(text.as_py() or ""), END_OF_DOCUMENT)
            full.extend(packer.add(doc_id.as_py(), ids))
            if len(full) >= _ROWS:
                yield batch_of(full, True)
                full = []
    if full:
        yield batch_of(full, True)
    if left := [piece for window in packer.open for piece in window[2]]:
        yield batch_of(left, False)


def merge_leftovers(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Lay the pieces of unfinished sequences end to end and cut them every ``length`` tokens."""
    task = F.shiftright("sequence_id", 32)
    size = F.length("ids") / 4
    # One row per task: where its leftovers begin among all.
    tasks = pieces.groupBy(task.alias("task")).agg(F.sum(size).cast("long").alias("size")).select(
        "task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("before"))
    own = Window.partitionBy("task").orderBy("sequence_id", "offset")
    placed = pieces.withColumn("task", task).withColumn("size", size.cast("long")) \
        .withColumn("at", F.sum("size").over(own) - F.col("size")).join(tasks, "task") \
        .withColumn("at", F.col("at") + F.col("before"))
    cut = placed.withColumn("number", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length))))
    begin = F.greatest("at", F.col("number") * length)
    end = F.least(F.col("at") + F.col("size"), (F.col("number") + 1) * length)
    return cut.select(
        "doc_id", (F.col("start") + begin - F.col("at")).alias("start"),
        F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
        "doc_tokens", (F.lit(_MERGED) + F.col("number")).alias("sequence_id"),
        (begin - F.col("number") * length).alias("offset"))


def pack(docs: DataFrame, tokenizer: bytes, folder: str, length: int = LENGTH,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces ``(doc_id, start, ids, doc_tokens, sequence_id, offset)`` of all ``docs(doc_id, text)``.

    ``ids`` are little-endian unsigned 32-bit token IDs of the byte-level BPE file ``tokenizer``; each document ends
    with ID 0, so a null or empty text has that one. ``start`` counts its document's IDs before the piece, ``offset``
    the sequence's. Every sequence but the very last is full. Rows with null or repeated IDs are packed like others.
    The pieces are written to ``folder`` once, as texts are encoded only once.
    """
    kind = docs.schema["doc_id"].dataType
    number = kind.simpleString() == "bigint"
    rows = docs.select(F.col("doc_id") if number else F.col("doc_id").cast("string"), "text")
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    pieces = stored(rows.mapInArrow(
        lambda batches: _pack(batches, file.value, pa.int64() if number else pa.string(), length, open_sequences),
        PIECE.format(id="long" if number else "string")), f"{folder}/pieces")
    return pieces.where("done").drop("done").unionByName(merge_leftovers(pieces.where("not done"), length))
