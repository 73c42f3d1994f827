"""Words of many texts at once, found and hashed in the shared UTF-8 buffer of an Arrow array.

Working on the buffer keeps the work per byte in numpy; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
# A-Z in lower case, all other bytes as they are.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8).tobytes()
# Bytes of words that end at white space only.
SPACED = (~np.isin(_CODES, [9, 10, 11, 12, 13, 32])).tobytes()
# Bytes of words that end at anything but ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = ((_CODES >= 128) | ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 97) & (_CODES <= 122))).tobytes()

# Words longer than this are hashed one by one.
_LONG_WORD = 512


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``max_bytes``; a longer text is a run of its own. Nulls become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(len(texts), max(stop, start + 1))
        yield texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a slice, and the n + 1 positions where texts begin and end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words in text order: ``text[starts[i]:ends[i]]`` in one lower-case buffer, and the words before each text."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; equal words have equal hashes in every process."""
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64)
        # Eight bytes beginning at any position, read as one number.
        eights = np.ndarray(len(self.text) + 1, "<u8", self.text + bytes(8), strides=(1,))
        left, at = np.arange(len(self)), self.starts
        while len(left):
            rest = self.ends[left] - at
            unused = np.uint64(8) * np.maximum(8 - rest, 0).astype(np.uint64)
            hashes[left] = mix(hashes[left] + (eights[at] << unused))
            more = (rest > 8) & (lengths[left] <= _LONG_WORD)
            left, at = left[more], at[more] + 8
        for i in np.flatnonzero(lengths > _LONG_WORD):
            hashes[i] = xxhash.xxh64_intdigest(self.text[self.starts[i]:self.ends[i]])
        return hashes


def words(texts: pa.Array, kind: bytes) -> Words:
    """The words of a slice of texts in lower case (A-Z); ``kind`` marks the bytes that words are made of."""
    data, offsets = utf8(texts)
    text = data.tobytes().translate(LOWER)
    inside = np.frombuffer(text.translate(kind), np.bool_)
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(text)]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    finishes[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(text, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))
