"""Interpolated modified Kneser-Ney language model of word n-grams, counted in Spark.

Words are numbered first. Then tasks count the n-grams of their texts and exchange them by their last word but one:
contexts and shorter n-grams follow from an n-gram and share that word, so one exchange serves them all. N-grams of
words that would fill a task are spread by one more word, and only what they share is exchanged again. The model is a
folder of hash tables that scoring tasks map into memory: they touch only the pages that their texts need.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.sharedfiles import mapped, opened
from cartlens.llm.textbuffers import SPACED, mix, slices, words

ORDER = 3
# Word hashes have 48 bits, so that they travel in 6 bytes.
_WORD_BYTES = 6
_BEGIN, _END = 1, 2
# Tokens that a task gathers before it sums them.
_BUFFER = 1 << 21
_COUNTED = "kind string, part int, size int, data binary"
# Texts that are scored at once: each look at a file of the model serves many words.
_SCORED_BYTES = 1 << 22
# Of each hash range of words, so many of the most frequent ones are looked at for words that fill a task.
_FREQUENT = 64


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts, each text closed by an end token, and where each text begins."""
    found = words(texts, SPACED)
    hashes = np.maximum(found.hashes() >> np.uint64(64 - 8 * _WORD_BYTES), np.uint64(_END + 1))
    return np.insert(hashes, found.first[1:], np.uint64(_END)), found.first + np.arange(len(found.first))


def grams(hashes: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order`` words that end at each token, one array per place; before a text stand begin tokens."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    columns = []
    for distance in range(order - 1, 0, -1):
        column = np.full(len(hashes), _BEGIN, np.uint64)
        column[distance:] = hashes[:max(len(hashes) - distance, 0)]
        columns.append(np.where(place < distance, np.uint64(_BEGIN), column))
    return [*columns, hashes]


def key(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each word sequence."""
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = mix(out + column)
    return out


def summed(columns: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Hashes in order, sequences and sums of ``numbers``, with equal sequences as one."""
    keys = key(columns)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(starts):
        return keys, columns, numbers
    first = order[starts]
    return keys[starts], [column[first] for column in columns], [np.add.reduceat(n[order], starts) for n in numbers]


def _places(distinct: int) -> type:
    """The shortest type that numbers so many different entries."""
    return np.uint8 if distinct <= 1 << 8 else np.uint16 if distinct <= 1 << 16 else np.uint32


def home(columns: list[np.ndarray], parts: int, spread: np.ndarray) -> np.ndarray:
    """The part that counts each n-gram: by its last word but one, and by one more word if that one is in ``spread``."""
    if len(columns) == 1:
        return (mix(columns[0]) % np.uint64(parts)).astype(np.int64)
    main, other = columns[-2], columns[-3] if len(columns) > 2 else columns[-1]
    mixed = mix(main)
    wide = np.isin(main, spread)
    mixed[wide] = mix(mixed[wide] + other[wide])
    return (mixed % np.uint64(parts)).astype(np.int64)


def context_home(columns: list[np.ndarray], parts: int, spread: np.ndarray) -> np.ndarray:
    """The part that holds each context: that of the n-grams which continue it, but for spread single words."""
    return home([*columns, columns[-1]] if len(columns) > 1 else columns, parts, spread)


def _lead(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The two words before the last one as one number, so that its sorted values are close together, and the others."""
    if len(columns) == 1:
        return columns[0], []
    *others, first, second = [columns[-1], *columns[:-1]]
    return (second << np.uint64(32)) | first, others


def _packed(columns: list[np.ndarray], numbers: list[np.ndarray]) -> bytes:
    """Sequences and their numbers, sorted and byte by byte of equal worth, which compresses best."""
    lead, others = _lead(columns)
    order = np.argsort(lead)
    table = np.stack([np.diff(lead[order], prepend=np.uint64(0)), *[c[order].astype("<u8") for c in (*others, *numbers)]])
    return pa.Codec("zstd").compress(table.view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1).tobytes(), asbytes=True)


def _unpacked(data: bytes, size: int, places: int, width: int) -> list[np.ndarray]:
    """Columns and numbers of :func:`_packed`."""
    rows = max(places - 1, 1) + width
    plain = np.frombuffer(pa.Codec("zstd").decompress(data, rows * size * 8, asbytes=True), np.uint8)
    lead, *rest = np.ascontiguousarray(plain.reshape(rows, 8, size).transpose(0, 2, 1)).view("<u8")[:, :, 0]
    lead = np.cumsum(lead, dtype=np.uint64)
    if places == 1:
        return [lead, *rest]
    first, second = lead & np.uint64(0xFFFFFFFF), lead >> np.uint64(32)
    last, *others = [*rest[:places - 2], first, second]
    return [*others, last, *rest[places - 2:]]


def _row(kind: str, part: int, size: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([part], pa.int32()), pa.array([size], pa.int32()), pa.array([data])],
                                      ["kind", "part", "size", "data"])


def _parted(kind: str, parts: int, to: np.ndarray, columns: list[np.ndarray], numbers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Summed sequences as one row for each part in ``to``."""
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(edges)):
        rows = order[edges[part]:edges[part + 1]]
        yield _row(kind, int(part), len(rows), _packed([c[rows] for c in columns], [n[rows] for n in numbers]))


def _count(batches: Iterator[pa.RecordBatch], order: int, parts: int, words_of: Model | None) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of ``order`` numbered words of whole texts; without a model, their words."""
    held: list[list[np.ndarray]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(column) for column in zip(*held)]
        held.clear()
        if columns:
            _, columns, numbers = summed(columns, [np.ones(len(columns[0]), np.int64)])
            spread = words_of.spread if words_of else np.zeros(0, np.uint64)
            yield from _parted(f"grams-{order}" if words_of else "words", parts, home(columns, parts, spread), columns, numbers)

    for batch in batches:
        for texts in slices(batch.column("text")):
            hashes, first = tokens(texts)
            held.append(grams(words_of.numbered(hashes), first, order) if words_of else [hashes])
            if sum(len(columns[0]) for columns in held) >= _BUFFER:
                yield from rows()
    yield from rows()


def _gathered(table: pa.Table, places: int, width: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The rows of one part, of ``places`` words and ``width`` numbers per sequence, summed."""
    rows = [_unpacked(data.as_py(), size.as_py(), places, width) for size, data in zip(table["size"], table["data"])]
    columns = [np.concatenate(column) for column in zip(*rows)]
    return summed(columns[:places], [column.astype(np.int64) for column in columns[places:]])


def _bits(size: int) -> int:
    """How many leading bits of a hash choose its bucket in a file of ``size`` entries."""
    return max(1, (size >> 4).bit_length())


def _marks(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and the 32 bits that tell it from others there."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64), ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def _written(kind: str, part: int, keys: np.ndarray, numbers: list[np.ndarray], folder: str) -> Iterator[pa.RecordBatch]:
    """Write sorted hashes and their numbers as a file of the model; the row names it."""
    if not len(keys):
        return
    file = f"{kind}-{part}-{uuid.uuid4().hex}"
    files, root = opened(folder)
    bits = _bits(len(keys))
    buckets, marks = _marks(keys, bits)
    # Few combinations of numbers are different, so each is written once and entries name its place.
    _, first, at = np.unique(key([column.astype(np.uint64) for column in numbers]), return_index=True, return_inverse=True)
    with files.open_output_stream(f"{root}/{file}", compression=None) as out:
        out.write(np.searchsorted(buckets, np.arange((1 << bits) + 1)).astype(np.uint32).tobytes())
        out.write(marks.tobytes())
        out.write(at.astype(_places(len(first))).tobytes())
        for column in numbers:
            out.write(column[first].astype(np.float64).tobytes())
    counts = numbers[0]
    sums = [int(counts.sum()), *[int((counts == n).sum()) for n in range(1, 5)], int((counts > 2).sum())]
    top = np.argsort(-counts)[:_FREQUENT] if kind == "words" else counts[:0]
    frequent = [[int(place), int(counts[place])] for place in top]
    yield _row("file", part, 0, json.dumps([kind, part, file, len(keys), len(first), sums, frequent]).encode())


def _merge(group: tuple, table: pa.Table, folder: str, parts: int, turn: int, spread: np.ndarray) -> pa.Table:
    """Write what one part of a table adds to the model; pass on what other parts must add up.

    From n-grams follow the statistics of their contexts, and the n-grams that are a word shorter, counted by how
    many different words stand before them. Rows of kind ``file`` name the files that are done. N-grams wait for the
    ``turn`` of their length, contexts of one word for that of single words.
    """
    kind, part = group[0].as_py(), group[1].as_py()
    name, _, length = kind.partition("-")
    level = int(length or 1)
    if kind == "file" or turn != (1 if name == "contexts" else level):
        return table.select(["kind", "part", "size", "data"])
    keys, columns, numbers = _gathered(table, level - (name == "contexts"), 4 if name == "contexts" else 1)
    rows = [*_written(kind, part, keys, numbers, folder)]
    while name == "grams" and level > 1 and len(keys):
        counts = numbers[0]
        classes = [np.asarray(n, np.int64) for n in (counts, counts == 1, counts == 2, counts > 2)]
        keys, contexts, classes = summed(columns[:-1], classes)
        here = np.full(len(keys), True) if level > 2 else ~np.isin(contexts[0], spread)
        rows += _written(f"contexts-{level}", part, keys[here], [n[here] for n in classes], folder)
        contexts = [column[~here] for column in contexts]
        rows += _parted(f"contexts-{level}", parts, context_home(contexts, parts, spread), contexts, [n[~here] for n in classes])
        level -= 1
        keys, columns, numbers = summed(columns[1:], [np.ones(len(counts), np.int64)])
        here = np.full(len(keys), level > 2) if level != 2 else ~np.isin(columns[0], spread)
        away = [column[~here] for column in columns]
        rows += _parted(f"grams-{level}", parts, home(away, parts, spread), away, [numbers[0][~here]])
        keys, columns, numbers = keys[here], [column[here] for column in columns], [numbers[0][here]]
        rows += _written(f"grams-{level}", part, keys, numbers, folder)
    return pa.Table.from_batches(rows)


@dataclass
class Table:
    """One table of the model: for each part its files, with the numbers of entries and of different numbers."""

    files: dict[int, list[tuple[str, int, int]]] = field(default_factory=dict)
    sums: np.ndarray = field(default_factory=lambda: np.zeros(6, np.int64))

    def size(self) -> int:
        """The number of different sequences."""
        return sum(size for files in self.files.values() for _, size, _ in files)


@dataclass
class Model:
    """A model of ``order`` words in ``folder``; its arrays are mapped when a process first needs them."""

    folder: str
    order: int
    parts: int
    tables: dict[str, Table]
    # Numbers of words so frequent that their n-grams are spread over many parts.
    spread: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def __post_init__(self):
        self._mapped: dict[str, tuple[np.ndarray, ...]] = {}

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_mapped"} | {"_mapped": {}}

    def _arrays(self, name: str, size: int, different: int) -> tuple[np.ndarray, ...]:
        """Where buckets begin, the marks in them, the places of their numbers, and the numbers."""
        if name not in self._mapped:
            kind = np.dtype(_places(different))
            ends = np.cumsum([4 * ((1 << _bits(size)) + 1), 4 * size, kind.itemsize * size])
            begins, marks, places, numbers = np.split(np.asarray(mapped(self.folder, name)), ends)
            self._mapped[name] = (begins.view(np.uint32), marks.view(np.uint32), places.view(kind),
                                  numbers.view(np.float64).reshape(-1, different))
        return self._mapped[name]

    def _found(self, table: str, keys: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each file its part, which hashes it has, their places there and their numbers."""
        order = np.argsort(parts.astype(_places(self.parts)), kind="stable")
        edges = np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(edges)):
            rows = order[edges[part]:edges[part + 1]]
            for file in self.tables[table].files.get(int(part), []):
                begins, marks, places, numbers = self._arrays(*file)
                buckets, asked = _marks(keys[rows], _bits(len(marks)))
                at, end = begins[buckets].astype(np.int64), begins[buckets + 1].astype(np.int64)
                # Pass over the smaller marks of each bucket in steps of falling powers of two.
                for power in reversed(range(int((end - at).max()).bit_length())):
                    after = at + (1 << power)
                    at = np.where((after <= end) & (marks.take(after - 1, mode="clip") < asked), after, at)
                hit = np.flatnonzero((at < end) & (marks.take(at, mode="clip") == asked))
                yield int(part), rows[hit], at[hit], numbers[:, places[at[hit]]]

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, above those of begin tokens; zero for words that the model doesn't know."""
        asked, back = np.unique(hashes, return_inverse=True)
        out = np.where(asked == _BEGIN, np.uint64(_BEGIN), np.uint64(0))
        starts = self.starts()
        for part, rows, at, _ in self._found("words", key([asked]), home([asked], self.parts, self.spread)):
            out[rows] = (at + starts[part]).astype(np.uint64)
        return out[back]

    def starts(self) -> dict[int, int]:
        """The number of the first word of each part."""
        sizes = {part: files[0][1] for part, files in sorted(self.tables["words"].files.items())}
        return dict(zip(sizes, accumulate(sizes.values(), initial=_BEGIN + 1)))

    def find(self, table: str, columns: list[np.ndarray], width: int = 1) -> np.ndarray:
        """The numbers of each sequence in a table, one row per column; zeros for unknown ones."""
        if len(columns) == 1:
            # Texts repeat their words, so each is looked up once.
            different, back = np.unique(columns[0], return_inverse=True)
            return self._numbers(table, [different], width)[:, back]
        return self._numbers(table, columns, width)

    def _numbers(self, table: str, columns: list[np.ndarray], width: int) -> np.ndarray:
        out = np.zeros((width, len(columns[0])))
        place = context_home if table.startswith("contexts") else home
        for _, rows, _, numbers in self._found(table, key(columns), place(columns, self.parts, self.spread)):
            out[:, rows] = numbers
        return out

    def discounts(self, level: int) -> np.ndarray:
        """What sequences seen once, twice and more often give up, from how many there are of each count."""
        _, one, two, three, four, _ = self.tables[f"grams-{level}"].sums.astype(float)
        share = one / max(one + 2 * two, 1)
        found = [n - (n + 1) * share * more / less if less else n / 2
                 for n, less, more in ((1, one, two), (2, two, three), (3, three, four))]
        return np.array([min(max(value, 0.1), n) for n, value in enumerate(found, 1)])

    def probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """The probability of the last word of each n-gram of word hashes after the words before it."""
        return self.chances([self.numbered(column) for column in columns])

    def chances(self, columns: list[np.ndarray]) -> np.ndarray:
        """The probabilities of n-grams of numbered words."""
        sums = self.tables["grams-1"].sums.astype(float)
        discount = self.discounts(1)
        total = max(sums[0], 1)
        left = discount @ [sums[1], sums[2], sums[5]] / total if sums[0] else 1.0
        count = self.find("grams-1", columns[-1:])[0]
        chance = _above(count, discount) / total + left / (self.tables["words"].size() + 1)
        for level in range(2, self.order + 1):
            discount = self.discounts(level)
            context = self.find(f"contexts-{level}", columns[-level:-1], 4)
            count = self.find(f"grams-{level}", columns[-level:])[0]
            total = np.maximum(context[0], 1)
            chance = np.where(context[0] > 0, (_above(count, discount) + discount @ context[1:] * chance) / total, chance)
        return chance


def _above(count: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Counts after their discount."""
    return np.where(count > 0, count - discount[np.clip(count, 1, 3).astype(int) - 1], 0)


def train(docs: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the n-grams of all ``docs(text)`` and write the model to ``folder``, which all executors share.

    A null text is empty and has an end token only. Every task writes files of its own; the model names those of
    finished tasks, so a lost executor changes nothing. There are as many parts as shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files, root = opened(folder)
    files.create_dir(root, recursive=True)
    model = Model(folder, order, parts, {name: Table() for name in ("words", *[f"grams-{n}" for n in range(1, order + 1)],
                                                                    *[f"contexts-{n}" for n in range(2, order + 1)])})
    frequent = _add(model, docs, None, [1])
    starts, most = model.starts(), model.tables["words"].sums[0] / parts
    model.spread = np.array([starts[part] + place for part, place, count in frequent if count > most], np.uint64)
    # Spread words bring pairs that are added up in a turn of their own.
    _add(model, docs, docs.sparkSession.sparkContext.broadcast(model),
         [n for n in range(order, 0, -1) if n in (order, 1) or n == 2 and len(model.spread)])
    return model


def _merged(rows: DataFrame, folder: str, parts: int, turn: int, spread: np.ndarray) -> DataFrame:
    return rows.groupBy("kind", "part").applyInArrow(lambda group, table: _merge(group, table, folder, parts, turn, spread), _COUNTED)


def _add(model: Model, docs: DataFrame, words_of: Broadcast | None, turns: list[int]) -> list[tuple[int, int, int]]:
    """Count words, or the n-grams of the words of a model, and add their files to ``model``; frequent words by part and place."""
    folder, order, parts, spread = model.folder, model.order, model.parts, model.spread
    rows = docs.select("text").mapInArrow(
        lambda batches: _count(batches, order if words_of else 1, parts, words_of and words_of.value), _COUNTED)
    for turn in turns:
        rows = _merged(rows, folder, parts, turn, spread)
    found = []
    for row in rows.toLocalIterator():
        kind, part, name, size, different, sums, frequent = json.loads(bytes(row.data))
        model.tables[kind].files.setdefault(part, []).append((name, size, different))
        model.tables[kind].sums = model.tables[kind].sums + np.array(sums)
        found += [(part, place, count) for place, count in frequent]
    return found


SCORES = "struct<n_tokens: long, n_known: long, base: double, score: double>"


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """Column ``SCORES`` of whole texts, with log10 probabilities.

    ``n_tokens`` counts words and one end token, ``n_known`` those that training texts have. ``base`` is the text's
    probability by single words with one added to each count, ``score`` the model's. A null text is empty.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORES)
    def of(texts: pa.Array) -> pa.Array:
        known = shared.value
        total, distinct = int(known.tables["words"].sums[0]), known.tables["words"].size()
        parts: list[list[np.ndarray]] = [[np.zeros(0)] * 4]
        for some in slices(texts, _SCORED_BYTES):
            hashes, first = tokens(some)
            numbers, counts = known.numbered(hashes), known.find("words", [hashes])[0]
            base = np.log10((counts + 1) / (total + distinct + 1))
            chance = np.log10(known.chances(grams(numbers, first, known.order)))
            parts.append([np.diff(first), *[np.add.reduceat(n, first[:-1]) for n in ((counts > 0).astype(int), base, chance)]])
        columns = [np.concatenate(column) for column in zip(*parts)]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(column).cast(kind) for column, kind in zip(columns, kinds)],
                                          ["n_tokens", "n_known", "base", "score"])

    return of(text)
