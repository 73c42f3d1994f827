"""Language of texts and of their parts.

A word's script leaves the languages that are written in it; letter triples score the word in each of
them; a Viterbi search with a penalty for every change of language labels the words of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.textbuffers import slices, utf8

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2000
# What a change of language costs, in units of log likelihood.
PENALTY = 12.0
# A language is written in a script if this share of its training words is.
LEAST_SHARE = 0.01
_GRAMS = 1 << 16
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
RESULT = "struct<lang: string, score: double, spans: array<struct<begin: int, end: int, lang: string>>>"

# Where the blocks of a script begin in Unicode; a code point belongs to the last one that begins before it.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Burmese"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB50, "Arabic"), (0xFF00, "Other"), (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_BEGINS = np.array([begin for begin, _ in SCRIPTS])
_NAMES = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@dataclass
class Spelling:
    """The words of many texts: the triple code at each letter byte, and where words and texts begin."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    first: np.ndarray


def spelling(texts: pa.Array) -> Spelling:
    """Read the words, runs of letters in lower case, of a slice of texts."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = utf8(pc.binary_join_element_wise(space, spaced, space, nothing))
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    wide = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.uint32)
    at = np.flatnonzero(inside)
    codes = (wide[at - 1] << 16 | wide[at] << 8 | wide[at + 1]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    before = np.concatenate(([0], np.cumsum(inside)))[starts]
    a, b, c, d = (wide[starts + i] for i in range(4))
    points = np.select([a < 0x80, a < 0xE0, a < 0xF0],
                       [a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63],
                       (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)
    return Spelling(codes, before, np.diff(np.append(before, len(codes))),
                    _NAMES[np.searchsorted(_BEGINS, points, side="right") - 1], np.searchsorted(starts, offsets))


@dataclass
class Model:
    """Languages, the log likelihood of letter triples in each, and the scripts that each is written in."""

    languages: list[str]
    triples: np.ndarray
    written: np.ndarray

    def words(self, read: Spelling) -> np.ndarray:
        """The score of each word in each language; languages not written in its script are out of the question."""
        if not len(read.starts):
            return np.zeros((0, len(self.languages)))
        scores = np.add.reduceat(self.triples[read.codes], read.starts, axis=0).astype(float)
        possible = self.written[read.scripts]
        return np.where(possible | ~possible.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 50)

    def label(self, texts: pa.Array) -> list[tuple]:
        """Rows of ``RESULT`` for a slice of texts."""
        read = spelling(texts)
        scores = self.words(read)
        labels = best_path(scores, read.first, PENALTY)
        text = np.repeat(np.arange(len(texts)), np.diff(read.first))
        shares = np.bincount(text * len(self.languages) + labels, read.lengths, len(texts) * len(self.languages)) \
            .reshape(len(texts), -1)
        sizes = pc.utf8_length(texts).to_numpy()
        # Marks belong to words, but alone they are no letters.
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        rows = []
        for i, share in enumerate(shares):
            own = labels[read.first[i]:read.first[i + 1]]
            if not lettered[i] or not self.languages:
                rows.append((UNKNOWN, 0.0, []))
                continue
            main = int(share.argmax())
            if share[main] == share.sum():
                spans = [(0, int(sizes[i]), self.languages[main])]
            else:
                spans = self._spans(texts[i].as_py(), own)
            rows.append((self.languages[main], float(share[main] / share.sum()), spans))
        return rows

    def _spans(self, text: str, labels: np.ndarray) -> list[tuple[int, int, str]]:
        """Parts of a text in one language each; a part ends where the first word of the next begins."""
        turns = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist()]
        begins = [word.start() for word in _LETTERS.finditer(text)]
        cuts = [0, *[begins[min(turn, len(begins) - 1)] for turn in turns[1:]], len(text)]
        return [(a, b, self.languages[labels[turn]]) for turn, a, b in zip(turns, cuts, cuts[1:])]


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text; a change of language costs ``penalty``.

    A text keeps one language throughout if no run of its words gains half the penalty in another one: two runs that
    fill the text share one change. The search goes word by word, through all remaining texts at once, only where such
    a run exists.
    """
    labels = np.zeros(len(scores), np.int64)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return labels
    sizes = np.diff(first)[filled]
    main = np.add.reduceat(scores, first[filled], axis=0).argmax(axis=1)
    labels[:] = np.repeat(main, sizes)
    gain = np.cumsum(scores - np.take_along_axis(scores, labels[:, None], axis=1), axis=0)
    # Sums before each word; later texts lie lower, so the lowest sum so far is always one of the same text.
    drop = 2 * np.abs(gain).max() + 1
    text = np.repeat(np.arange(len(filled)), sizes)[:, None] * drop
    low = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gain[:-1]]) - text, axis=0) + text
    mixed = np.flatnonzero(np.maximum.reduceat((gain - low).max(axis=1), first[filled]) > penalty / 2)
    order = mixed[np.argsort(-sizes[mixed], kind="stable")]
    begin, left = first[filled][order], sizes[order]
    if not len(order):
        return labels
    came = np.zeros(scores.shape, np.int16)
    score = scores[begin]
    final = np.zeros(len(order), np.int64)
    stay = np.arange(scores.shape[1])
    for step in range(1, left[0] + 1):
        live = np.searchsorted(-left, -step, side="left")
        final[live:len(score)] = score[live:].argmax(axis=1)
        score = score[:live]
        if not live:
            break
        top = score.argmax(axis=1)[:, None]
        change = np.take_along_axis(score, top, axis=1) - penalty
        came[begin[:live] + step] = np.where(change > score, top, stay)
        score = np.maximum(score, change) + scores[begin[:live] + step]
    now = final.copy()
    for step in range(left[0] - 1, -1, -1):
        live = np.searchsorted(-left, -step, side="left")
        at = begin[:live] + step
        labels[at] = now[:live]
        now[:live] = came[at, now[:live]]
    return labels


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples and scripts of the texts of each language, one row per language."""
    triples: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for part in slices(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                read = spelling(part)
                triples[lang] = triples.get(lang, 0) + np.bincount(read.codes, minlength=_GRAMS)
                scripts[lang] = scripts.get(lang, 0) + np.bincount(read.scripts, minlength=len(SCRIPT_NAMES))
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(triples), pa.string()), pa.array([t.tobytes() for t in triples.values()], pa.binary()),
         pa.array([s.tobytes() for s in scripts.values()], pa.binary())], ["lang", "triples", "scripts"])


def fit(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Learn the languages that ``docs(doc_id, text, lang)`` names, each from about ``docs_per_language`` documents.

    The documents of a language are taken by the hash of their IDs. Null languages and texts teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    chance = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) / F.lit(2.0 ** 64) + 0.5
    sample = known.join(F.broadcast(sizes), "lang").where(chance * F.col("size") <= docs_per_language) \
        .select("lang", "text").repartition(8)
    triples: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(_count, "lang string, triples binary, scripts binary").toLocalIterator():
        triples[row.lang] = triples.get(row.lang, 0) + np.frombuffer(row.triples, np.int64)
        scripts[row.lang] = scripts.get(row.lang, 0) + np.frombuffer(row.scripts, np.int64)
    languages = sorted(triples)
    if not languages:
        return Model([], np.zeros((_GRAMS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    counts = np.stack([triples[lang] for lang in languages], axis=1) + 0.1
    written = np.stack([scripts[lang] for lang in languages], axis=1)
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                 written >= LEAST_SHARE * np.maximum(written.sum(axis=0), 1))


def language(spark: SparkSession, text: Column, model: Model) -> Column:
    """Column ``RESULT``: the main language of a whole text, its share of the letters, and all parts.

    A text without letters, null or empty, is ``und`` with score 0 and no parts.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        rows = [row for part in slices(texts) for row in shared.value.label(part)]
        kind = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        spans = pa.array([[dict(zip(("begin", "end", "lang"), span)) for span in row[2]] for row in rows], pa.list_(kind))
        return pa.StructArray.from_arrays(
            [pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], pa.float64()), spans],
            ["lang", "score", "spans"])

    return of(text)
