"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are equal) that holds at least four periods and six words, and that no
neighbouring word extends.  Generation loops, tables of filler and broken page
scrapes look like this.

Runs of short periods are found by comparing the words with themselves at each
short distance.  For longer periods, hashes of ``k`` consecutive words are
thinned out to the least one of every window of ``k / 2``.  What is least in
one window is least in the window one period later, so a run has pairs of equal
hashes one period apart.  Such pairs are extended word by word.  Each ``k``
serves the periods from ``k / 2`` to ``k``, and ``k`` doubles until no text is
long enough, so the work grows with the length of a text and not with its
square.

Defined cases: a null text has no words; a text without words has no runs and
collapses to an empty text; repeated rows give repeated results; texts are
taken whole, and one text's words must fit in a task's memory (about 200 bytes
for each word).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanprep.llm.hashing import mix
from hanprep.llm.segments import text_groups

LEAST_PERIODS = 4
LEAST_WORDS = 6
SHORT_PERIOD = 8

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of every window; ``width`` is a power of two."""
    reach = 1
    while reach < width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some window of ``width`` places."""
    least = np.pad(_windows(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_windows(least, width, np.maximum) == hashes)


def _equal_beyond(words: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
    """How many places follow ``at`` in one direction whose word recurs ``lag`` later."""
    count, open_, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(open_):
        place = (at + step * count)[open_, None] + step * np.arange(1, width + 1)
        same = (words.take(place, mode="clip")
                == words.take(place + lag[open_, None], mode="clip"))
        more = np.where(same.all(axis=1), width, same.argmin(axis=1))
        count[open_] += more
        open_, width = open_[more == width], min(2 * width, 1024)
    return count


def _at_lag(words: np.ndarray, lag: int) -> np.ndarray:
    """Rows of start, end and period of the stretches that repeat after ``lag`` words."""
    edges = np.diff((words[:-lag] == words[lag:]).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + lag
    return np.c_[starts, ends, np.full(len(starts), lag)]


def _at_scale(words: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """The same for periods above ``size / 2`` and up to ``size``, from pairs of minimizers."""
    place = _minimizers(hashes, size // 2)
    place = place[np.argsort(hashes[place], kind="stable")]
    lag = np.diff(place)
    pair = (hashes[place[1:]] == hashes[place[:-1]]) & (lag > size // 2) & (lag <= size)
    at, lag = place[:-1][pair], lag[pair]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    # Pairs of one distance that touch each other lie in one stretch.
    first = np.flatnonzero((np.diff(lag, prepend=0) != 0) | (np.diff(at, prepend=0) > size))
    last = np.append(first[1:], len(at))[:len(first)] - 1
    starts, ends, lag = at[first], at[last] + size, lag[first]
    starts = starts - _equal_beyond(words, starts, lag, -1)
    ends = ends + _equal_beyond(words, ends - 1, lag, 1) + lag
    return np.c_[starts, ends, lag]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, end and period of all runs in an array of word numbers.

    Several texts may follow each other.  A number that occurs nowhere else
    must stand before, between and after them.  ``longest`` is the number of words
    of the longest text.
    """
    found = [_at_lag(words, lag) for lag in range(1, min(SHORT_PERIOD, longest) + 1)]
    hashes, size = mix(words), 1
    while LEAST_PERIODS * (size // 2 + 1) <= longest and len(hashes) > size:
        if size > SHORT_PERIOD:
            found.append(_at_scale(words, hashes, size))
        hashes = mix(mix(hashes[:-size]) + hashes[size:])
        size *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # A stretch also repeats after multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in text_groups(t.as_py() for t in batch.column(1)):
            yield _search_texts(batch.column(0).slice(begin, len(texts)), texts)


def _search_texts(documents: pa.Array, texts: list[str]) -> pa.RecordBatch:
    # Bytes are split at ASCII white space only.
    words = [text.encode().split() for text in texts]
    counts = np.array([len(w) for w in words])
    begins = np.cumsum(counts + 1) - counts
    numbers: dict[bytes, int] = {}
    flat = -1 - np.arange(begins[-1] + counts[-1] + 1, dtype=np.int64)
    for begin, own in zip(begins.tolist(), words):
        flat[begin:begin + len(own)] = [numbers.setdefault(w, len(numbers)) for w in own]
    runs = find_runs(flat, int(counts.max()))
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    collapsed = []
    for begin, own in zip(begins.tolist(), words):
        keep = kept[begin:begin + len(own)]
        collapsed.append(b" ".join(own if keep.all() else [own[i] for i in np.flatnonzero(keep)]))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]),
         pa.array(runs[:, 2])], names=["start", "length", "period"])
    return pa.record_batch(
        [documents, pa.ListArray.from_arrays(pa.array(bounds), found),
         pa.array(collapsed, pa.binary()).cast(pa.string())],
        names=["document", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """Find the runs in the ``text`` of every row, and leave one period of each.

    Returns the columns named in ``keep``; ``runs``, with start, length and
    period in words; and ``collapsed``, the text without words that lie in a
    run beyond its first period, joined by single spaces.
    """
    rows = docs.select(F.struct(*keep).alias("document"), "text")
    kept = rows.schema["document"].dataType.simpleString()
    return (rows.mapInArrow(_search, f"document {kept}, runs array<{RUN}>, collapsed string")
            .select("document.*", "runs", "collapsed"))


def _more_periods(a: Column, b: Column) -> Column:
    """Order of two runs: the one that holds more periods first, then by start and period."""
    periods = b["length"] * a["period"] - a["length"] * b["period"]
    return F.coalesce(*[F.when(x != 0, F.signum(x).cast("int")) for x in
                        (periods, a["start"] - b["start"], a["period"] - b["period"])], F.lit(0))


def run_report(found: DataFrame) -> DataFrame:
    """Number of runs, the run that repeats most often, and digests of runs and collapsed text."""
    by_place = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    lines = F.transform(by_place, lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"]))
    most = F.get(F.array_sort("runs", _more_periods), F.lit(0))
    return (found.withColumn("most", most)
            .withColumn("n_runs", F.size("runs").cast("long"))
            .withColumns({name: F.col("most")[name] for name in ("start", "length", "period")})
            .withColumn("exponent_milli", F.expr("1000 * length div period"))
            .withColumn("runs_sha256", F.sha2(F.array_join(lines, ""), 256))
            .withColumn("collapsed_sha256", F.sha2("collapsed", 256))
            .drop("runs", "collapsed", "most"))
