"""Words of a text as 64-bit hashes in numpy arrays, shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Hash of each word seen, computed once; forgotten when a million words are held."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space (space, tab to carriage return); null has none.

    ``lower`` lower-cases A-Z only: bytes.lower leaves every other character alone.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * MIX2
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, in order; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * MIX + hashes[k:k + n]
    return mix(out)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """The set of word shingles, sorted: a text shorter than ``size`` words is one shingle."""
    if len(hashes) == 0:
        return hashes
    return np.unique(windows(hashes, min(size, len(hashes))))
