"""Token ids of texts put together from the ids of their distinct segments.

Most words of a corpus repeat.  A tokenizer whose merges never cross certain
places in a text can encode each distinct segment between them once, and look
it up afterwards.  Segments are cut, hashed and looked up as whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from hanprep.llm.hashing import PieceHasher, mix

# Python's memory for one task stays bounded: texts are encoded in groups of
# about this many characters, and known segments are forgotten beyond a number.
GROUP_CHARACTERS = 1_000_000
KNOWN_SEGMENTS = 1_000_000
TABLE_BITS = (22, 20, 18, 16)


class _Numbers:
    """Finds the numbers of 64-bit hashes in tables of falling size.

    A hash whose slots are all taken stays unknown, which costs time only.
    """

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self._tables = [np.full(1 << bits, -1, np.int32) for bits in TABLE_BITS]

    def _slots(self, level: int, hashes: np.ndarray) -> np.ndarray:
        turned = mix(hashes ^ np.uint64(level)) if level else hashes
        return (turned >> np.uint64(64 - TABLE_BITS[level])).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the hashes, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        left = np.arange(len(hashes))
        for level, table in enumerate(self._tables):
            if not len(self.hashes) or not len(left):
                break
            at = table[self._slots(level, hashes[left])]
            same = (at >= 0) & (self.hashes[at] == hashes[left])
            found[left[same]] = at[same]
            left = left[~same & (at >= 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        left = np.arange(len(self.hashes), len(self.hashes) + len(hashes), dtype=np.int32)
        self.hashes = np.concatenate([self.hashes, hashes])
        for level, table in enumerate(self._tables):
            slots = self._slots(level, self.hashes[left])
            free = table[slots] < 0
            table[slots[free]] = left[free]
            left = left[table[slots] != left]


class SegmentEncoder:
    """Encodes texts through a function that encodes lists of distinct segments.

    ``cut`` marks the bytes of a text at which a segment begins; it sees many
    texts at once.  A text's first byte always begins a segment, and its last
    byte never a further one, as the cut can't tell what follows it.  ``encode`` returns
    the ids of a list of segments one after another, and how many each has.
    """

    def __init__(self, cut: Callable[[np.ndarray], np.ndarray],
                 encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self._cut, self._encode, self._hash = cut, encode, PieceHasher()
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, data: bytes, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray) -> None:
        ids, lengths = self._encode([data[a:b].decode()
                                     for a, b in zip(starts.tolist(), ends.tolist())])
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids])
        self._numbers.add(hashes)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        parts = [text.encode() for text in texts]
        joined = b"".join(parts)
        ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(joined, np.uint8)
        begins = self._cut(data)
        begins[ends[ends > 0] - 1] = False
        begins[0] = True
        begins[ends[ends < len(data)]] = True
        starts = np.flatnonzero(begins)
        hashes = self._hash(data, starts)
        numbers = self._numbers.find(hashes)
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            new, first, again = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            stops = np.append(starts[1:], len(data))
            numbers[unknown] = len(self._lengths) + again
            self._learn(joined, starts[unknown[first]], stops[unknown[first]], new)
        lengths = self._lengths[numbers]
        until = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._starts[numbers] - until + lengths, lengths)
                        + np.arange(until[-1])]
        # Ids up to the end of each text, from the segments that begin before it.
        counts = np.diff(np.r_[0, until][np.searchsorted(starts, ends)], prepend=0)
        if len(self._lengths) > KNOWN_SEGMENTS:
            self._forget()
        return ids, counts


def text_groups(texts: Iterable[str | None],
                characters: int = GROUP_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into groups of whole texts of bounded size, with each group's start.

    A null text counts as empty.
    """
    start, group, size = 0, [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= characters:
            yield start, group
            start, group, size = start + len(group), [], 0
    if group:
        yield start, group
