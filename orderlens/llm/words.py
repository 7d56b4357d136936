"""Words and word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

MEMO_WORDS = 400_000
"""Distinct words whose hash or ids a task remembers before it starts afresh; results don't depend on it."""


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8 with A-Z in lower case, split at ASCII white space; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash by word, filled on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total + codes[k:len(codes) - width + 1 + k])
    return np.unique(total)
