"""Words of a text as arrays: where they lie, and hashes of runs of them.

A word is a run of ASCII letters and digits and of any characters beyond
ASCII.  Upper-case ASCII letters count as lower-case ones.
"""

from __future__ import annotations

import numpy as np

from hanprep.llm.hashing import BYTE_VALUES, PieceHasher, mix

SHINGLE = 5
_IN_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_LOWER = np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)])
_hash = PieceHasher(BYTE_VALUES[_LOWER])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in UTF-8 bytes."""
    inside = _IN_WORD[data]
    change = np.diff(np.r_[False, inside, False].astype(np.int8))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return _hash(data[inside], np.cumsum(ends - starts) - (ends - starts)), starts, ends


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total) + words[k:k + count]
    return mix(total)


def text_shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's word runs; a run that repeats counts each time.

    The n-th repeat of a run has a hash of its own, so that sets of these
    hashes compare texts by how often runs occur.
    """
    hashes = np.sort(shingle_hashes(word_hashes(np.frombuffer(text.encode(), np.uint8))[0]))
    if not len(hashes):
        return hashes
    place = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]], place, 0))
    repeat = place - first
    return np.sort(np.where(repeat > 0, mix(hashes + repeat.astype(np.uint64)), hashes))
