"""Align the tokens of two tokenizers over the same text and count which tokens stand for which.

Where tokens of both end at the same byte, the text falls into groups. A byte range of a text gives a fragment: its
groups, and what is still open before the first and after the last common end. Joining neighbouring fragments closes
what was open between them, in whatever order they are joined, so parts of very long texts are encoded by different
tasks and joined as a tree.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.bytebpe import ByteEncoder
from cartlens.llm.components import stored
from cartlens.llm.sharedfiles import mapped, opened

# Characters of a text that one task encodes, and neighbouring fragments joined at once.
PART = 1 << 20
FAN = 8

SPACE = "▁"
_PARTS = re.compile(r" +[^ ]*")
# Both tokenizers start a new token here, whatever stands around it.
_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
# So they do at a single space before a character that prints.
_WORD_CUT = re.compile(r" (?<=[^ ] )(?=\S)")
_REMEMBERED = 400_000
# Characters of words whose groups a task remembers, and of texts that it splits at once.
_REMEMBERED_TEXT = 1_500_000
_SPLIT_TEXT = 1 << 19
_ROWS = 512
_INPUT = ("id", "place", "part", "text", "base", "low", "high")
_FRAGMENT = ("place long, part int, valid boolean, head binary, tail binary, closed boolean, groups string, n_a long, n_b long, "
             "n_groups long, pairs array<long>, counts array<long>")


class PieceEncoder(dict):
    """Token IDs by a SentencePiece model, found word by word and remembered; None where tokens change the text."""

    def __init__(self, model: bytes):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("this model has tokens with a space inside; its texts can't be encoded word by word")
        self.pieces = {i: bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace(SPACE, " ").encode()
                       for i, name in enumerate(names)}

    def words(self, words: list[str]) -> Iterator[list[int] | None]:
        """The IDs of words without spaces, each with a space before it; None if they don't give back its bytes."""
        for word, ids in zip(words, self._model.encode(words, num_threads=1)):
            if not word:
                # At the end of a text; alone it would be no token.
                ids = self._model.encode("a ")[len(self._model.encode("a")):]
            same = SPACE not in word and b"".join(map(self.pieces.__getitem__, ids)) == b" " + word.encode()
            yield ids if same else None

    def _learn(self, parts: list[str]) -> None:
        for part, ids in zip(parts, self.words([part[1:] for part in parts])):
            self[part] = None if ids is None else array("i", ids).tobytes()

    def ids(self, text: str) -> np.ndarray | None:
        """The IDs of a text, which the model puts a space before; None if they don't give back its bytes."""
        if len(self) > _REMEMBERED:
            self.clear()
        parts = _PARTS.findall(" " + text)
        self._learn([part for part in set(parts) if part not in self])
        found = list(map(self.__getitem__, parts))
        return None if None in found else np.frombuffer(b"".join(found), np.int32)


@dataclass
class Groups:
    """Closed groups: ``a1,a2|b1;`` for each, how many tokens and groups, and how often each ID pair is linked."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        pairs, at = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([self.counts, other.counts]), len(pairs)).astype(np.int64)
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, pairs, counts)


class Tokens:
    """Tokens of both sides, ``a`` and ``b``, each as IDs and the bytes of the text up to their ends."""

    def __init__(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
        self.a, self.a_ends, self.b, self.b_ends = a, a_ends, b, b_ends

    def between(self, low: int, high: float) -> Tokens:
        """Tokens that end after ``low`` and not after ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], side="right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*[np.concatenate(both) for both in zip(self._arrays(), other._arrays())])

    def _arrays(self) -> list[np.ndarray]:
        return [self.a, self.a_ends, self.b, self.b_ends]

    def packed(self) -> bytes:
        return np.concatenate([[len(self.a)], *self._arrays()]).astype(np.int64).tobytes()

    @staticmethod
    def unpacked(data: bytes) -> Tokens:
        values = np.frombuffer(data, np.int64)
        n, rest = values[0], values[1:]
        half = 2 * n + (len(rest) - 2 * n) // 2
        return Tokens(rest[:n], rest[n:2 * n], rest[2 * n:half], rest[half:])

    def groups(self) -> Groups:
        """All groups, if both sides begin and end at the same bytes."""
        if not len(self.a):
            return Groups()
        written, _, linked = self.aligned()
        n_groups = len(self.a) + len(self.b) - len(linked)
        return Groups("".join(written), len(self.a), len(self.b), n_groups, *np.unique(linked, return_counts=True))

    def aligned(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups as written, token by token, all ends of tokens, and the ID pair that is linked before each end.

        Both sides have tokens, and begin and end at the same bytes. There is an end fewer than tokens for each group.
        """
        a_last, b_last = (_found(mine, others) for mine, others in ((self.a_ends, self.b_ends), (self.b_ends, self.a_ends)))
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        # Of each group first the tokens of one side, then those of the other.
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = self.a * 4 + a_last
        codes[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, side="right")] = self.b * 4 + 2 * b_last
        # Between two neighbouring ends of either side lies the overlap of exactly one pair.
        ends = np.union1d(self.a_ends, self.b_ends)
        linked = (self.a[np.searchsorted(self.a_ends, ends)].astype(np.int64) << 32) | self.b[np.searchsorted(self.b_ends, ends)]
        return list(map(_WRITTEN.__getitem__, codes.tolist())), ends, linked


class _Written(dict):
    """Token IDs with what follows them: nothing more of the group's side, the other side, or the next group."""

    def __missing__(self, code: int) -> str:
        self[code] = f"{code // 4}{',|;'[code % 4]}"
        return self[code]


_WRITTEN = _Written()


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted, non-empty array ``among``."""
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


class WordGroups(dict):
    """The groups of words, found together for many new words and remembered; None where tokens change the word.

    A word lies between two places where both tokenizers start a new token, so the groups of a text are those of its words.
    """

    def __init__(self, a_side: ByteEncoder, b_side: PieceEncoder):
        super().__init__()
        self._a_side, self._b_side, self._characters = a_side, b_side, 0
        self._a_sizes, self._b_sizes = _sizes(a_side.pieces), _sizes(b_side.pieces)

    def tokens(self, text: str, b: np.ndarray, base: int = 0) -> Tokens:
        """The tokens of a text that begins, with a space before it, at byte ``base``; ``b`` are its SentencePiece IDs."""
        a = self._a_side.ids(" " + text)
        return Tokens(a, base + np.cumsum(self._a_sizes[a]), b, base + np.cumsum(self._b_sizes[b]))

    def learn(self, words: set[str]) -> None:
        """Find the groups of those words that are not known."""
        if self._characters > _REMEMBERED_TEXT:
            self.clear()
            self._characters = 0
        new = [word for word in words if word not in self]
        self._characters += sum(map(len, new))
        self.update(dict.fromkeys(new))
        single = [word for word in new if " " not in word]
        found = dict(zip(single, self._b_side.words(single)))
        found |= {word: self._b_side.ids(word) for word in new if " " in word}
        found = {word: ids for word, ids in found.items() if ids is not None}
        # White space at the beginning of a text would go together with the space before it.
        first = [word for word in found if word[0].isspace()]
        for some in [[word for word in found if not word[0].isspace()], *[[word] for word in first]]:
            if some:
                self._add(some, np.fromiter(chain.from_iterable(map(found.__getitem__, some)), np.int64))

    def _add(self, words: list[str], b: np.ndarray) -> None:
        tokens = self.tokens(" ".join(words), b)
        written, ends, linked = tokens.aligned()
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        a_at, b_at, link_at = (np.searchsorted(values, word_ends, side="right") for values in (tokens.a_ends, tokens.b_ends, ends))
        pairs = linked.tobytes()
        token, link, a = 0, 0, 0
        for word, token_end, link_end, a_end in zip(words, (a_at + b_at).tolist(), (8 * link_at).tolist(), a_at.tolist()):
            self[word] = "".join(written[token:token_end]), a_end - a, pairs[link:link_end]
            token, link, a = token_end, link_end, a_end

    def groups(self, words: list[str]) -> Groups | None:
        """The groups of a text of these words; None if tokens change it."""
        found = list(map(self.__getitem__, words))
        if None in found:
            return None
        texts, sizes, pairs = zip(*found)
        text, n_a, linked = "".join(texts), sum(sizes), np.frombuffer(b"".join(pairs), np.int64)
        n_groups = text.count(";")
        return Groups(text, n_a, len(linked) + n_groups - n_a, n_groups, *np.unique(linked, return_counts=True))


@dataclass
class Fragment:
    """A byte range of a text: tokens up to the first common end, groups, and tokens after the last common end.

    ``groups`` is None if the range has no common end; all its tokens are then in ``head``.
    """

    head: Tokens
    groups: Groups | None
    tail: Tokens

    @staticmethod
    def of(tokens: Tokens, low: int, high: float) -> Fragment:
        """The fragment of the tokens that end after ``low`` and not after ``high``."""
        inside = tokens.between(low, high)
        common = np.intersect1d(inside.a_ends, inside.b_ends, assume_unique=True)
        none = inside.between(0, 0)
        if low and not len(common):
            return Fragment(inside, None, none)
        first, last = (common[0] if low else 0), (common[-1] if len(common) else 0)
        return Fragment(inside.between(0, first), inside.between(first, last).groups(), inside.between(last, np.inf))

    def __add__(self, other: Fragment) -> Fragment:
        if self.groups is None:
            return Fragment(self.head + other.head, other.groups, other.tail)
        between = self.tail + other.head
        if other.groups is None:
            return Fragment(self.head, self.groups, between)
        return Fragment(self.head, self.groups + between.groups() + other.groups, other.tail)


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut long texts: every part with enough text around its range to encode that as in the whole text."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = " " + batch["text"][row].as_py()
            edges = [(0, 0)]
            for at in range(size, len(text), size):
                before = [match.start() for match in _CUT.finditer(text, at - size // 2, at)]
                if before and _CUT.search(text, at, at + size // 2):
                    edges.append((at, before[-1]))
            high_byte = 0
            for part, ((low, start), (high, following)) in enumerate(zip(edges, [*edges[1:], (len(text), len(text))])):
                after = _CUT.search(text, high) if high < len(text) else None
                piece = text[start + 1:after.start() if after else len(text)]
                low_byte, high_byte = high_byte, high_byte + len(text[low:high].encode())
                base = low_byte - len(text[start:low].encode())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, 1), batch["place"].slice(row, 1), pa.array([part], pa.int32()), pa.array([piece]),
                     pa.array([base]), pa.array([low_byte]), pa.array([high_byte])], _INPUT)


def _rows(ids: list[pa.Array], rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Fragments as rows: the ID, place and part of each, whether its tokens give back the text, and the fragment."""
    columns = [[] for _ in range(12)]
    for place, part, fragment in rows:
        groups = fragment.groups if fragment and fragment.groups else Groups()
        values = (place, part, fragment is not None, fragment and fragment.head.packed(), fragment and fragment.tail.packed(),
                  bool(fragment and fragment.groups), groups.text, groups.n_a, groups.n_b, groups.n_groups, groups.pairs, groups.counts)
        for column, value in zip(columns, values):
            column.append(value)
    arrays = [pa.array(column, schema.field(i + 1).type) for i, column in enumerate(columns)]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *arrays], schema=schema)


def _schema(kind: pa.DataType) -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("id", kind), ("place", pa.int64()), ("part", pa.int32()), ("valid", pa.bool_()), ("head", pa.binary()),
                      ("tail", pa.binary()), ("closed", pa.bool_()), ("groups", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("pairs", longs), ("counts", longs)])


def _sizes(pieces: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(pieces) + 1, np.int64)
    sizes[list(pieces)] = [len(piece) for piece in pieces.values()]
    return sizes


def _split(texts: list[str], start: int) -> tuple[int, list[list[str]]]:
    """The words of some texts from ``start`` on, and where the next ones begin."""
    words, size = [], 0
    while start < len(texts) and size < _SPLIT_TEXT and len(words) < _ROWS:
        words.append(_WORD_CUT.split(texts[start]) if texts[start] else [])
        size += len(texts[start])
        start += 1
    return start, words


def _encode(batches: Iterator[pa.RecordBatch], byte_file: bytes, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """The fragment of each whole text."""
    known, none = None, Tokens(*[np.zeros(0, np.int64)] * 4)
    for batch in batches:
        if known is None:
            known = WordGroups(ByteEncoder(byte_file, special=False), PieceEncoder(piece_model))
        texts, places, start = batch["text"].to_pylist(), batch["place"].to_pylist(), 0
        while start < len(texts):
            end, words = _split(texts, start)
            known.learn(set(chain.from_iterable(words)))
            groups = [known.groups(some) if some else None for some in words]
            yield _rows([batch["id"].slice(start, end - start)], [(place, 0, found and Fragment(none, found, none))
                                                                  for place, found in zip(places[start:end], groups)], _schema(batch["id"].type))
            start = end


def _encode_parts(batches: Iterator[pa.RecordBatch], byte_file: bytes, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """The fragment of each part of a text."""
    known = None
    for batch in batches:
        if known is None:
            b_side = PieceEncoder(piece_model)
            known = WordGroups(ByteEncoder(byte_file, special=False), b_side)
        for row, (text, place, part, base, low, high) in enumerate(zip(*[batch[name].to_pylist() for name in
                                                                         ("text", "place", "part", "base", "low", "high")])):
            b = b_side.ids(text) if text else None
            fragment = None if b is None else Fragment.of(known.tokens(text, b, base), low, high)
            yield _rows([batch["id"].slice(row, 1)], [(place, part, fragment)], _schema(batch["id"].type))


def _join(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one; invalid if any is."""
    rows = sorted(table.to_pylist(), key=lambda row: row["part"])
    fragment = None
    if all(row["valid"] for row in rows):
        parts = []
        for row in rows:
            groups = Groups(row["groups"], row["n_a"], row["n_b"], row["n_groups"], *[np.array(row[n], np.int64) for n in ("pairs", "counts")])
            parts.append(Fragment(Tokens.unpacked(row["head"]), groups if row["closed"] else None, Tokens.unpacked(row["tail"])))
        fragment = reduce(Fragment.__add__, parts)
    kind = table.schema.field("id").type
    return pa.Table.from_batches([_rows([table["id"].combine_chunks().slice(0, 1)], [(rows[0]["place"], rows[0]["part"] // FAN, fragment)], _schema(kind))])


def align(docs: DataFrame, byte_file: bytes, piece_model: bytes, folder: str, id_column: str = "doc_id", part: int = PART) -> DataFrame:
    """Token groups of each ``docs(id_column, text)`` under a byte-level BPE file and a SentencePiece model, stored in ``folder``.

    One row per document: its ID, its ``place`` in the table, ``groups`` as ``a1,a2|b1;a3|b2,b3``, the numbers of tokens
    and groups, and ``pairs`` with ``counts``: how many links join each byte-level ID (upper 32 bits) to each
    SentencePiece ID, a link being two tokens that share bytes. Null and empty texts, and those that the tokens don't
    give back exactly, have none. Null and repeated IDs are rows of their own.
    """
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, {_FRAGMENT}"
    given = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part
    short = given.where(~is_long)
    shared = docs.sparkSession.sparkContext.broadcast((byte_file, piece_model))
    encode = lambda batches: _encode(batches, *shared.value)
    parts = given.where(is_long).withColumn("place", -1 - F.col("place")).mapInArrow(
        lambda batches: _pieces(batches, part),
        f"id {docs.schema[id_column].dataType.simpleString()}, place long, part int, text string, base long, low long, high long")
    encode_parts = lambda batches: _encode_parts(batches, *shared.value)
    long = stored(parts.repartition("place", "part").mapInArrow(encode_parts, schema), f"{folder}/parts-0", compression="zstd")
    last, turn = long.agg(F.max("part")).first()[0] or 0, 0
    while last > 0:
        last, turn = last // FAN, turn + 1
        long = stored(long.groupBy("place", F.floor(F.col("part") / FAN)).applyInArrow(_join, schema), f"{folder}/parts-{turn}", compression="zstd")
    texts = short.mapInArrow(encode, schema).unionByName(long).withColumn("groups", F.rtrim("groups", F.lit(";")))
    return stored(texts.select(F.col("id").alias(id_column), "place", "groups", "n_a", "n_b", "n_groups", "pairs", "counts"),
                  f"{folder}/texts", compression="zstd")


def _store_totals(group: tuple, table: pa.Table, folder: str) -> pa.Table:
    """Write how often the pairs of some SentencePiece IDs are linked, in order of the pairs."""
    pairs, totals = (table[name].to_numpy() for name in ("pairs", "total"))
    b_ids, at = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(b_ids), np.int64)
    np.maximum.at(highest, at, totals)
    order, name = np.argsort(pairs), f"links-{uuid.uuid4().hex}"
    files, root = opened(folder)
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(pairs[order].tobytes())
        out.write((2 * totals + (totals == highest[at]))[order].tobytes())
    return pa.table({"part": pa.array([group[0].as_py()], pa.int64()), "name": [name]})


@dataclass
class LinkTotals:
    """How often each ID pair is linked, in files by SentencePiece ID that a process maps when it first needs them."""

    folder: str
    parts: int
    names: dict[int, str]
    arrays: dict[int, np.ndarray] = field(default_factory=dict)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often these pairs are linked, and whether no pair of the same SentencePiece ID is linked more often."""
        parts = (pairs & 0xFFFFFFFF) % self.parts
        order, found = np.lexsort((pairs, parts)), np.zeros(len(pairs), np.int64)
        edges = np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(edges)).tolist():
            if part not in self.arrays:
                self.arrays[part] = mapped(self.folder, self.names[part]).view(np.int64).reshape(2, -1)
            known, totals = self.arrays[part]
            at = order[edges[part]:edges[part + 1]]
            found[at] = totals[np.searchsorted(known, pairs[at])]
        return found >> 1, found & 1


def usualness(texts: DataFrame, folder: str, *others: str | Column) -> DataFrame:
    """How usual the links of each text of :func:`align` are in all of them: ``(place, n_links, n_best, count_sum, *others)``.

    ``n_best`` links have an ID pair that is linked as often as any pair of its SentencePiece ID; ``count_sum`` adds up
    over links how often their pair is linked. ``others`` are further columns of the texts.
    """
    spark = texts.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{folder}/links"
    files, root = opened(folder)
    files.create_dir(root, recursive=True)
    # At most one row per ID pair, and per SentencePiece ID no more than the other vocabulary has.
    totals = texts.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy("pairs").agg(F.sum("counts").alias("total"))
    stored_totals = totals.groupBy((F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)) % parts).alias("part")).applyInArrow(
        lambda group, table: _store_totals(group, table, folder), "part long, name string")
    shared = spark.sparkContext.broadcast(LinkTotals(folder, parts, {row.part: row.name for row in stored_totals.toLocalIterator()}))

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def of(pairs: pa.Array, counts: pa.Array) -> pa.Array:
        sums = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(pairs), _ROWS):
            some, linked = pairs.slice(start, _ROWS), counts.slice(start, _ROWS).flatten().to_numpy()
            total, is_best = shared.value.find(some.flatten().to_numpy())
            ends = np.cumsum(some.value_lengths().to_numpy())
            running = np.cumsum([linked, linked * is_best, linked * total], axis=1)
            sums.append(np.diff(np.insert(running, 0, 0, axis=1)[:, ends], axis=1, prepend=0))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(sums, axis=1))), ["n_links", "n_best", "count_sum"])

    return texts.select("place", of("pairs", "counts").alias("_found"), *others).select("place", "_found.*", *[
        name for name in texts.select(*others).columns])
