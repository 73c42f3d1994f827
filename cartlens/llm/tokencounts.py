"""Token counts by a SentencePiece BPE model, without merging words that are known to be one token."""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Spaces belong to what follows them; the last ones may stand alone.
_PARTS = re.compile(r" +[^ ]*")
# Word lengths kept by each worker.
_REMEMBERED = 400_000


def single_tokens(model: bytes) -> list[str]:
    """The words that the model encodes as one token when they stand after a space, each tried out.

    Also proves that texts can be cut before their spaces: no token has a space after another
    character, and the model leaves white space as it is.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(SPACE in token.lstrip(SPACE) for token in tokens) or len(encoder.encode("a  b")) == len(encoder.encode("a b")) \
            or any(encoder.encode(f"a{c}b") == encoder.encode("a b") for c in "\t\n\r 　"):
        raise ValueError("this model merges or changes white space; its texts can't be counted word by word")
    words = [token[1:] for token in tokens if token.startswith(SPACE) and len(token) > 1]
    return [word for word, ids in zip(words, encoder.encode(words)) if len(ids) == 1 and SPACE not in word]


class TokenCounter(dict):
    """Tokens of each part of a text (without its first space); unknown parts are encoded when asked for."""

    def __init__(self, model: bytes, single: list[str]):
        super().__init__()
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Only a single space at the end of a text leaves an empty part.
        self._known = dict.fromkeys(single, 1) | {"": len(self._encoder.encode("a ")) - len(self._encoder.encode("a"))}
        self.update(self._known)

    def __missing__(self, part: str) -> int:
        count = len(self._encoder.encode(part))
        self[part] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text, as the model's own library counts them."""
        if not text:
            return 0
        if len(self) > _REMEMBERED + len(self._known):
            self.clear()
            self.update(self._known)
        parts = text.split(" ")
        if "" in parts or SPACE in text:
            parts = [part[1:] for part in _PARTS.findall(" " + text.replace(SPACE, " "))]
        return sum(map(self.__getitem__, parts))


def token_count(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Column: tokens of whole texts under a SentencePiece ``model`` file; 0 for null and empty ones."""
    shared = spark.sparkContext.broadcast((model, single_tokens(model)))
    counters: list[TokenCounter] = []

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(*shared.value))
        return pa.array([counters[0].count(t.as_py()) for t in texts], pa.int64())

    return of(text)
