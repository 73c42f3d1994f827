"""Token IDs of a byte-level BPE vocabulary file, as the tokenizers library gives them but several times faster."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such files: itself if it prints, else the next one from U+0100."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printed]
    return {chr(byte): byte for byte in printed} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteEncoder:
    """Encodes texts with the vocabulary of a tokenizer file given as bytes.

    Special strings become their own IDs, or are ordinary text if ``special`` is false.
    """

    def __init__(self, file: bytes, special: bool = True):
        description = json.loads(file)
        splitter = description["pre_tokenizer"]
        if description["model"]["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] \
                or description["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        named = {token["content"]: token["id"] for token in description["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): rank for word, rank in description["model"]["vocab"].items()
                 if word not in named}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=named)
        self._file, self._special = file, special
        # The bytes of each token, by ID.
        self.pieces = {rank: word for word, rank in ranks.items()} | {i: content.encode() for content, i in named.items()}

    def ids(self, text: str) -> np.ndarray:
        """The token IDs of a whole text, without added tokens."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all" if self._special else set(), disallowed_special=())
        except ValueError:
            # About a million white-space characters in a row are too many for the faster library.
            plain = Tokenizer.from_buffer(self._file)
            plain.encode_special_tokens = not self._special
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
