"""64-bit keys for words and word shingles, in numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys, one to one (the finalizer of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct keys of all runs of ``size`` words.

    Words are split at ASCII white space and A-Z is lower-cased. A text with fewer
    words has its whole word sequence as its only shingle; a null text or one
    without words has none.
    """
    keys = word_keys((text or "").encode("utf-8", "replace").lower().split())
    if not len(keys):
        return keys
    size = min(size, len(keys))
    runs = keys[: len(keys) - size + 1] + np.uint64(size)
    for i in range(1, size):
        runs = mix64(runs) + keys[i : len(keys) - size + 1 + i]
    return np.unique(mix64(runs))
