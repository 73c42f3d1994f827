"""Positional inverted index of training text, searched for the phrases of test sets.

The index is sharded by document: each block of whole texts has its own sorted postings, a term's
hash in the high bits and its position in the low ones. Every shard answers every test phrase, so
no list of a frequent word is ever gathered in one place. One free position parts the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import stored
from cartlens.llm.textbuffers import ALPHANUMERIC, slices, words

BLOCK_BYTES = 2 << 20
WINDOW = 13
# Test items that meet a block of the index at once.
ITEMS_AT_ONCE = 10_000
_CELLS = 1 << 22

INDEX = "block long, bits int, postings binary, doc_ids array<{id}>, first array<int>"


def _index_blocks(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), BLOCK_BYTES):
            found = words(texts, ALPHANUMERIC)
            places = np.arange(len(found), dtype=np.uint64) + found.text_of().astype(np.uint64)
            bits = (len(found) + len(texts)).bit_length()
            postings = found.hashes() >> np.uint64(bits) << np.uint64(bits) | places
            postings.sort()
            ids = batch.column("id").slice(done, len(texts)).to_pylist()
            first = found.first + np.arange(len(found.first))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([bits], pa.int32()), pa.array([postings.tobytes()]),
                 pa.array([ids], pa.list_(kind)), pa.array([first.astype(np.int32)], pa.list_(pa.int32()))],
                ["block", "bits", "postings", "doc_ids", "first"])
            done += len(texts)
            block += 1


def build_index(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The index of whole ``docs(<id_column>, text)``, one row per block; a null text has no words.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Write the result
    before searching it more than once. IDs may be null or repeat; each row stays a document.
    """
    kind = docs.schema[id_column].dataType
    arrow = pa.int64() if kind.simpleString() == "bigint" else pa.string()
    ids = F.col(id_column) if arrow == pa.int64() else F.col(id_column).cast("string")
    return docs.select(ids.alias("id"), "text").mapInArrow(
        lambda batches: _index_blocks(batches, arrow), INDEX.format(id="long" if arrow == pa.int64() else "string"))


def stored_index(docs: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """The index of ``docs``, written to ``folder`` with a page per block, so that no task buffers many of them."""
    return stored(build_index(docs, id_column), f"{folder}/index",
                  **{"parquet.page.row.count.limit": "1", "parquet.page.size.row.check.min": "1"})


class Block:
    """One block of the index, ready to search."""

    def __init__(self, bits: int, postings: bytes, first: np.ndarray):
        self.bits = np.uint64(bits)
        self.postings = np.frombuffer(postings, np.uint64)
        self.first = first
        self.places = (self.postings & np.uint64((1 << bits) - 1)).astype(np.int64)
        # The term at each position, with 0 at the free ones.
        self.terms = np.zeros(int(first[-1]) if len(first) else 0, np.uint64)
        self.terms[self.places] = self.postings >> self.bits

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term begin and end."""
        low = terms << self.bits
        return np.searchsorted(self.postings, low), \
            np.searchsorted(self.postings, low | np.uint64((1 << int(self.bits)) - 1), side="right")

    def phrase(self, hashes: np.ndarray, window: int) -> np.ndarray:
        """Positions of all words inside an occurrence of ``window`` consecutive terms (or all, if fewer)."""
        terms = hashes >> self.bits
        window = min(window, len(terms))
        begin, end = self.lists(terms)
        counts = end - begin
        rarest = np.lib.stride_tricks.sliding_window_view(counts, window).argmin(axis=1)
        anchors = np.unique(rarest + np.arange(len(rarest)))
        anchors = anchors[counts[anchors] > 0]
        if not len(anchors):
            return np.zeros(0, np.int64)
        # The lists of the rarest terms, moved back to where the item would begin.
        starts = np.unique(np.concatenate([self.places[begin[i]:end[i]] - i for i in anchors]))
        hits = []
        for at in range(0, len(starts), max(1, _CELLS // len(terms))):
            some = starts[at:at + max(1, _CELLS // len(terms))]
            places = some[:, None] + np.arange(len(terms))
            inside = (places >= 0) & (places < len(self.terms))
            same = inside & (self.terms[np.where(inside, places, 0)] == terms)
            run = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
            row, offset = np.nonzero(run[:, window:] - run[:, :-window] == window)
            hits.append(((some[row] + offset)[:, None] + np.arange(window)).ravel())
        return np.unique(np.concatenate(hits))

    def near(self, hashes: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest term that have every other term within ``distance`` words in the same text."""
        begin, end = self.lists(np.unique(hashes) >> self.bits)
        order = np.argsort(end - begin, kind="stable")
        found = self.places[begin[order[0]]:end[order[0]]]
        text = np.searchsorted(self.first, found, side="right")
        low = np.maximum(found - distance, self.first[text - 1])
        high = np.minimum(found + distance, self.first[np.minimum(text, len(self.first) - 1)] - 1)
        for i in order[1:]:
            places = np.append(self.places[begin[i]:end[i]], np.iinfo(np.int64).max)
            good = places[np.searchsorted(places, low)] <= high
            found, low, high = found[good], low[good], high[good]
        return np.sort(found)


def _search(batches: Iterator[pa.RecordBatch], window: int, distance: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part = {name: batch.column(name)[row] for name in batch.schema.names}
            first = part["first"].values.to_numpy().astype(np.int64)
            block = Block(part["bits"].as_py(), part["postings"].as_buffer(), first)
            items = part["items"].values
            texts = items.field("text")
            out: dict[str, list] = {"text": [], "item_id": [], "words": []}
            done = 0
            for some in slices(texts):
                found = words(some, ALPHANUMERIC)
                hashes = found.hashes()
                for i in range(len(some)):
                    terms = hashes[found.first[i]:found.first[i + 1]]
                    if not len(terms):
                        continue
                    hits = block.phrase(terms, window) if distance is None else block.near(terms, distance)
                    if len(hits):
                        owner = np.searchsorted(first, hits, side="right") - 1
                        cuts = np.flatnonzero(np.diff(owner)) + 1
                        for text, own in zip(owner[np.append(0, cuts)], np.split(hits, cuts)):
                            out["text"].append(int(text))
                            out["item_id"].append(items.field("item_id")[done + i].as_py())
                            out["words"].append((own - first[text]).astype(np.int32))
                done += len(some)
            n = len(out["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["block"].as_py()] * n, pa.int64()), pa.array(out["text"], pa.int32()),
                 part["doc_ids"].values.take(pa.array(out["text"], pa.int64())),
                 pa.array(out["item_id"], items.field("item_id").type), pa.array(out["words"], pa.list_(pa.int32()))],
                ["block", "text", "doc_id", "item_id", "words"])


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, distance: int | None = None) -> DataFrame:
    """Matches of ``items(item_id, text)``: rows ``(block, text, doc_id, item_id, words)``, one per document and item.

    ``(block, text)`` names the document's place in the index. ``words`` has the word numbers, from 0, inside
    any exact occurrence of ``window`` consecutive words of the item; an item of fewer words counts as one window.
    With ``distance``, it has those of the item's rarest word that are within ``distance`` words of all its others.
    Items without words match nothing. The test set meets the index in groups of ``ITEMS_AT_ONCE`` items.
    """
    groups = items.where("text is not null").select(
        F.struct("item_id", "text").alias("item"),
        F.floor(F.monotonically_increasing_id() / ITEMS_AT_ONCE).alias("part")).groupBy("part").agg(
        F.collect_list("item").alias("items")).select("items")
    ids = index.schema["doc_ids"].dataType.elementType.simpleString()
    item = items.schema["item_id"].dataType.simpleString()
    return index.crossJoin(groups).mapInArrow(
        lambda batches: _search(batches, window, distance),
        f"block long, text int, doc_id {ids}, item_id {item}, words array<int>")


def contamination(index: DataFrame, items: DataFrame, window: int = WINDOW, parts: int = 20) -> DataFrame:
    """Rows ``(doc_id, n_words, n_hit, items, contaminated)``, one per document of ``index``.

    ``n_hit`` counts words inside occurring windows, each once; ``items`` has the IDs of items with such a window as
    sorted strings. A document is contaminated if at least one in ``parts`` of its words is hit.
    """
    texts = index.select("block", F.posexplode(F.arrays_zip("doc_ids", F.slice("first", 2, F.size("doc_ids")).alias("end"),
                                                            F.slice("first", 1, F.size("doc_ids")).alias("begin")))
                         .alias("text", "d")).select(
        "block", "text", F.col("d.doc_ids").alias("doc_id"), (F.col("d.end") - F.col("d.begin") - 1).cast("long").alias("n_words"))
    hits = search(index, items, window).groupBy("block", "text").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return texts.join(hits, ["block", "text"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") * parts >= F.col("n_words"), F.lit(False)).alias("contaminated"))
