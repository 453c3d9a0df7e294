"""Hashes of words and other pieces of text, computed for whole arrays at once."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x += np.uint64(_STEP)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(256))


class PieceHasher:
    """Hashes consecutive pieces of a byte array; equal pieces get equal hashes."""

    def __init__(self, values: np.ndarray = BYTE_VALUES) -> None:
        self._values = values
        self._powers = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the pieces that begin at ``starts`` and cover ``data``."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = np.diff(starts, append=len(data))
        longest = int(lengths.max())
        if len(self._powers) < longest:
            factors = np.full(2 * longest, _BASE, np.uint64)
            factors[0] = 1
            self._powers = np.cumprod(factors, dtype=np.uint64)
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        terms = self._values[data] * self._powers[place]
        return mix(np.add.reduceat(terms, starts) ^ lengths.astype(np.uint64))


class KeyIndex:
    """Finds the places of 64-bit keys in an array by multiplicative hashing.

    Keys that share a slot move on to a further, smaller table.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.append(keys, -1)
        self._tables: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        left, factor = np.arange(len(keys)), 0x9E3779B97F4A7C15
        bits = min(21, max(12, (8 * len(keys)).bit_length()))
        while len(left):
            multiplier, shift = np.uint64(factor), np.uint64(64 - bits)
            slot = (keys[left].astype(np.uint64) * multiplier) >> shift
            table = np.full(1 << bits, len(keys), np.int32)
            table[slot] = left
            self._tables.append((multiplier, shift, table))
            left = left[table[slot] != left]
            factor, bits = (factor * 0xBF58476D1CE4E5B9 | 1) % 2**64, min(bits, 16)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Places of the keys; the number of keys stands for an unknown one."""
        missing = len(self._keys) - 1
        found = np.full(len(wanted), missing, np.int32)
        open_, keys = slice(None), wanted
        for multiplier, shift, table in self._tables:
            at = table[(keys.astype(np.uint64) * multiplier) >> shift]
            same = self._keys[at] == keys
            found[open_] = np.where(same, at, missing)
            # An empty slot settles that the key is unknown.
            more = np.flatnonzero(~same & (at != missing))
            open_, keys = (more if isinstance(open_, slice) else open_[more]), keys[more]
            if not len(keys):
                break
        return found
