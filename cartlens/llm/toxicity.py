"""Toxicity of texts by a support vector machine on a string-subsequence kernel with Nyström landmarks.

The kernel compares two words by the sequences of four letters that both contain in order, gaps
allowed and discounted, so an insult with inserted letters, signs or spaces stays close to the plain one.
Landmarks are the words that mark toxic sentences. As the kernel is a scalar product of sequence counts,
the trained machine folds into one weight per sequence, which makes scoring a text a matter of lookups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.textbuffers import SPACED, slices, utf8

SEQUENCE = 4
SPAN = 6
GAP = 0.6
# Landmarks of each kind, telling words and clean ones.
LANDMARKS = 250
# Labelled documents of each kind that a model is fitted on, at most.
TOXIC_DOCS = 1500
CLEAN_DOCS = 3000
_CLEAN_WORDS = 15_000
_AT_ONCE = 10_000
_BITS = 5
_NONE = 255
# Stands before the first letter of a word, so that beginnings count.
_BEGIN = 31


def _letter(byte: int) -> int:
    """The letter class of a UTF-8 byte: a-z in either case, five classes for other letters, or none."""
    if byte < 0x80:
        return ord(chr(byte).lower()) - 97 if chr(byte).isalpha() else _NONE
    return 26 + byte % 5 if byte < 0xC0 else _NONE


LETTER = bytes(_letter(byte) for byte in range(256))
# Where the letters of a sequence stand, counted from its first.
PLACES = [places for places in combinations(range(1, SPAN), SEQUENCE - 1)]


@dataclass
class Letters:
    """The letters of many words in a row, each with the number of its word, and the words before each text."""

    letters: np.ndarray
    word: np.ndarray
    first: np.ndarray

    def sequences(self) -> Iterable[tuple[np.ndarray, np.ndarray, float]]:
        """For each way to place a sequence: where it begins, its code, and its discount."""
        for places in PLACES:
            reach = places[-1]
            begin = np.flatnonzero(self.word[:-reach] == self.word[reach:])
            code = self.letters[begin]
            for place in places:
                code = code << _BITS | self.letters[begin + place]
            yield begin, code, GAP ** (reach + 1 - SEQUENCE)

    def sizes(self) -> np.ndarray:
        """The length of each word's vector of discounted sequences, taken as all different, and 1 for words without."""
        letters = np.bincount(self.word, minlength=self.first[-1])
        squares = sum(GAP ** (2 * (places[-1] + 1 - SEQUENCE)) * np.maximum(letters - places[-1], 0) for places in PLACES)
        return np.sqrt(np.maximum(squares, 1))


def letters_of(texts: pa.Array) -> Letters:
    """The letters of whole texts; words end at white space, and letters that stand alone in a row are one word."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = utf8(pc.binary_join_element_wise(space, texts, nothing))
    raw = data.tobytes()
    letters = np.frombuffer(bytearray(raw.translate(LETTER)), np.uint8)
    inside = np.frombuffer(raw.translate(SPACED), np.bool_)
    begins = np.append(~inside[:-1] & inside[1:], False)[:len(raw)]
    first = np.searchsorted(np.flatnonzero(begins), offsets)
    word = np.cumsum(begins, dtype=np.int32) - 1
    alone = np.bincount(word[letters != _NONE], minlength=first[-1]) == 1
    joined = alone.copy()
    joined[1:] &= alone[:-1]
    joined[first[:-1][first[:-1] < len(joined)]] = False
    letters[begins] = np.where(joined, _NONE, _BEGIN)
    number = np.cumsum(~joined, dtype=np.int32)
    kept = letters != _NONE
    return Letters(letters[kept].astype(np.int32), number[word[kept]] - 1, np.append(0, number)[first])


@dataclass
class Model:
    """Weights of all letter sequences, and the line that turns a text's highest word score into a probability."""

    weights: np.ndarray
    slope: float
    middle: float

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest score of any word of each text of a slice; 0 for texts without words."""
        found = letters_of(texts)
        total = np.zeros(len(found.letters), np.float32)
        for begin, code, discount in found.sequences():
            total[begin] += self.weights[code] * np.float32(discount)
        scores = np.bincount(found.word, total, found.first[-1]) / found.sizes()
        best = np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(found.first))
        if len(filled):
            best[filled] = np.maximum.reduceat(scores, found.first[filled])
        return best

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        best = np.concatenate([np.zeros(0), *[self.highest(part) for part in slices(texts)]])
        return 1 / (1 + np.exp(np.clip(self.slope * (self.middle - best), -700, 700)))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, sequence codes and normalised counts: the sparse feature matrix of the kernel."""
    found = letters_of(pa.array(["".join(word.split()) for word in words], pa.large_string()))
    # A word here is a text, which keeps its number even if it has no letter.
    text = np.repeat(np.arange(len(words)), np.diff(found.first))
    parts = [(text[found.word[begin]], code, np.full(len(code), discount)) for begin, code, discount in found.sequences()]
    rows, codes, counts = (np.concatenate(part) for part in zip(*parts))
    return rows, codes, counts / found.sizes()[np.searchsorted(text, rows)]


def _telling_words(toxic: list[str], clean: list[str]) -> tuple[list[str], np.ndarray, list[str]]:
    """Words that mark toxic sentences, how often they do so, and words of clean ones.

    A word counts once per word before it, so that copies of a text prove nothing.
    """
    before: dict[str, set[str]] = {}
    for text in toxic:
        words = text.lower().split()
        for last, word in zip(["", *words], words):
            before.setdefault(word, set()).add(last)
    harmless = Counter(word for text in clean for word in set(text.lower().split()))
    telling = sorted((word for word, lasts in before.items() if len(lasts) >= 3 and 20 * harmless[word] <= len(lasts)
                      and sum(map(str.isalpha, word)) >= SEQUENCE),
                     key=lambda word: (-len(before[word]), word))
    return telling, np.array([len(before[word]) for word in telling], float), sorted(harmless)


def _machine(examples: np.ndarray, signs: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(examples.shape[1])
    for _ in range(30):
        inside = signs * (examples @ weights) < 1
        part = examples[inside] * shares[inside, None].astype(np.float32)
        new = np.linalg.solve((part.T @ examples[inside]).astype(float) + 1e-5 * np.eye(len(weights)), part.T @ signs[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _line(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve over highest scores.

    The middle lies in the gap that parts the two kinds best, whatever their numbers; the curve is as
    steep as to reach 0.95 and 0.05 at their medians if those lie evenly about it.
    """
    if toxic.all() or not toxic.any():
        return 1.0, float(np.median(best)) + (-3.0 if toxic.all() else 3.0)
    values = np.unique(best)
    shares = [np.searchsorted(np.sort(best[kind]), values) / kind.sum() for kind in (~toxic, toxic)]
    cut = int((shares[0] - shares[1]).argmax())
    middle = float(values[max(cut - 1, 0)] + values[cut]) / 2
    return 2 * np.log(19) / max(float(np.median(best[toxic]) - np.median(best[~toxic])), 0.1), middle


def train(toxic: list[str], clean: list[str]) -> Model:
    """Fit a model to labelled texts; without words that tell toxic ones apart, it gives every text the share of toxic ones."""
    fitted = lambda texts: [text for i, text in enumerate(texts) if i % 5]
    telling, support, harmless = _telling_words(fitted(toxic), fitted(clean))
    weights = np.zeros(1 << _BITS * SEQUENCE)
    if telling:
        against = harmless[::max(1, len(harmless) // _CLEAN_WORDS)]
        landmarks = telling[:LANDMARKS] + against[::max(1, len(against) // LANDMARKS)]
        rows, codes, counts = _features(landmarks)
        # Sequences that no landmark has don't matter.
        used = np.unique(codes)
        column = np.full(len(weights), -1, np.int32)
        column[used] = np.arange(len(used))
        points = np.zeros((len(landmarks), len(used)), np.float32)
        np.add.at(points, (rows, column[codes]), counts)
        values, vectors = np.linalg.eigh((points @ points.T).astype(float))
        strong = values > 1e-3 * values.max()
        root = (vectors[:, strong] / np.sqrt(values[strong])).T.astype(np.float32) @ points

        def examples(words: list[str]) -> np.ndarray:
            out = np.ones((len(words), len(root) + 1), np.float32)
            for at in range(0, len(words), 200):
                some = words[at:at + 200]
                rows, codes, counts = _features(some)
                known = column[codes] >= 0
                cells = rows[known] * len(used) + column[codes[known]]
                dense = np.bincount(cells, counts[known], len(some) * len(used)).reshape(len(some), -1)
                out[at:at + 200, :-1] = dense.astype(np.float32) @ root.T
            return out

        def scored(words: list[str]) -> np.ndarray:
            rows, codes, counts = _features(words)
            return np.bincount(rows, counts * weights[codes], len(words))

        marked = examples(telling)
        known = examples(against)
        for _ in range(3):
            signs = np.r_[np.ones(len(telling)), -np.ones(len(against))]
            shares = np.r_[np.sqrt(support) / np.sqrt(support).sum(), np.full(len(against), 1 / len(against))]
            found = _machine(np.vstack([marked, known]), signs, shares)
            weights[used] = found[:-1] @ root
            scores = np.concatenate([scored(harmless[at:at + _AT_ONCE]) for at in range(0, len(harmless), _AT_ONCE)]) + found[-1]
            hard = [harmless[i] for i in np.argsort(-scores)[:3000] if scores[i] > -0.5]
            new = sorted(set(hard) - set(against))
            if not new:
                break
            against, known = against + new, np.vstack([known, examples(new)])
    model = Model(weights.astype(np.float32), 1.0, 0.0)
    # The line is fitted to texts that the machine hasn't seen, if there are enough.
    held = lambda texts: texts[::5] if len(texts) >= 100 else texts
    texts = held(toxic) + held(clean)
    if texts:
        best = np.concatenate([model.highest(part) for part in slices(pa.array(texts))])
        model.slope, model.middle = _line(best, np.arange(len(texts)) < len(held(toxic)))
    return model


def fit(docs: DataFrame, labels: DataFrame, toxic_docs: int = TOXIC_DOCS, clean_docs: int = CLEAN_DOCS) -> Model:
    """Train on the texts of at most ``toxic_docs`` and ``clean_docs`` documents that ``labels(doc_id, toxic)`` marks.

    The documents are those with the lowest hashes of their IDs. Null labels, IDs and texts teach nothing.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", "toxic", F.xxhash64(F.col("doc_id").cast("string")).alias("order"))
    chosen = known.where("toxic = 1").orderBy("order", "doc_id").limit(toxic_docs).unionByName(
        known.where("toxic = 0").orderBy("order", "doc_id").limit(clean_docs))
    texts: dict[int, list] = {0: [], 1: []}
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    for row in sample.select("toxic", "text", "order").toLocalIterator():
        texts[row.toxic].append((row.order, row.text))
    return train(*[[text for _, text in sorted(texts[kind])] for kind in (1, 0)])


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """Column: the probability, from 0 to 1, that a whole text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return of(text)
