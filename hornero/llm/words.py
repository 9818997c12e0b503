"""Words and shingles of whole texts, as UTF-8 bytes.

``bytes.lower`` folds A-Z only and ``bytes.split`` cuts at space and tab to carriage return, so
neither depends on a locale or on Unicode white space.
"""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text; null and blank texts have none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word, in order."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(word, SEED) for word in words), np.uint64, len(words))
