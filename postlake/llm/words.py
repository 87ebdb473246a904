"""Words and word shingles as 64-bit hashes, equal in every process."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

SHINGLE_WORDS = 5
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all of its bits."""
    x = x ^ x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def words(text: str) -> np.ndarray:
    """Hashes of the words of a text: A-Z lowered, cut at ASCII white space."""
    found = text.encode().lower().split()
    return hash_array(np.array(found, object), categorize=False) if found else np.empty(0, np.uint64)


def chains(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words (at most five)."""
    total = hashes[:len(hashes) - n + 1] * _STEPS[0]
    for j in range(1, n):
        total += hashes[j:len(hashes) - n + 1 + j] * _STEPS[j]
    return mix(total)


def shingles(text: str) -> np.ndarray:
    """Distinct shingles in rising order; a text with fewer words than one
    shingle is a single one, and a text without words has none."""
    hashes = words(text)
    if not len(hashes):
        return hashes
    found = chains(hashes, min(SHINGLE_WORDS, len(hashes)))
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]
