"""Subword ids of texts from a byte-pair vocabulary, with the ids of frequent words kept ready."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import tiktoken

#: Splits text into pieces before byte pairs are merged; belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The first id that the vocabulary leaves free marks the end of a text.
END = 50256
#: Words whose ids a worker keeps, and the longest that it keeps.
KEPT_WORDS, KEPT_LENGTH = 400_000, 40
_LINE = "\n"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file's bytes; the folder defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Subwords:
    """Encodes texts to 16-bit ids. A text's ids are those of its words, cut before each space."""

    def __init__(self, vocabulary: bytes):
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in (line.split() for line in vocabulary.splitlines() if line)
        }
        self._encoding = tiktoken.Encoding(
            "subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._line = self._plain(_LINE)[0]
        self._known: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint16)

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one go, a line for each."""
        if len(self._known) + len(words) > KEPT_WORDS:
            # The words met first are mostly the frequent ones.
            self._known = dict(islice(self._known.items(), KEPT_WORDS // 4))
        plain = [word for word in words if _LINE not in word and len(word) <= KEPT_LENGTH]
        if plain:
            ids = self._plain(_LINE.join(plain))
            ends = np.flatnonzero(ids == self._line)
            starts = [0, *(ends + 1).tolist()]
            raw = ids.tobytes()
            for word, start, end in zip(plain, starts, [*ends.tolist(), len(ids)]):
                self._known[word] = raw[2 * start : 2 * end]

    def encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of each text, given as the pieces that follow one another in it."""
        self._learn(set().union(*texts).difference(self._known))
        return [self._join(pieces) for pieces in texts]

    def _join(self, pieces: list[str]) -> bytes:
        known = self._known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:  # a piece too long or too odd to keep
            return b"".join([known[x] if x in known else self._plain(x).tobytes() for x in pieces])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; null and empty texts have none."""
        cut = [_cut(text) if text else [] for text in texts]
        return self.encode_pieces(cut)


def _cut(text: str) -> list[str]:
    """Pieces that can be encoded apart: runs of spaces stay whole, so texts with any aren't cut."""
    if "  " in text:
        return [text]
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@lru_cache(maxsize=2)
def subwords(vocabulary: bytes) -> Subwords:
    """One encoder for each vocabulary in a Python process."""
    return Subwords(vocabulary)
