"""Exact top-k inner products on a bit-sliced index.

Vectors are turned into whole numbers and stored by bits: for each component
and each binary digit there is a bitmap over a block of rows.  The scores of
all rows of a block are summed at once with bitmap arithmetic, which leaves
them as bitmaps too.  The best rows are then selected from the most
significant score digit downward.  Rows that tie at the boundary are resolved
by their ids, and scores are exact.

Defined cases: vectors that are null, hold null or non-finite numbers or have
an unusual length take no part; a query never finds rows with its own id; of
several vectors with one query id the least one asks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanprep.llm.vectors import matrix, pack_number, usable
from hanprep.sources.tables import read_table

BLOCK_ROWS = 16_384
SHARE_ROWS = 16 * BLOCK_ROWS  # the most that one task keeps in memory, as bitmaps


class BitSlices:
    """Bitmaps of a block of integer vectors, in ascending order of id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.low = ids[order], int(values.min())
        above = (values[order] - self.low).T
        digits = max(1, int(above.max()).bit_length())
        self.slices = np.stack([_bitmap(above >> k & 1 == 1) for k in range(digits)])
        self.all = _bitmap(np.ones(len(ids), bool))

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the scores' digits, lowest first, and a number to add to each score.

        A negative factor counts a component's distance to the highest value
        instead, so that only positive numbers are added.
        """
        factors = np.abs(query)
        negative = query < 0
        slices = np.where(negative[None, :, None], ~self.slices & self.all, self.slices)
        highest = (1 << len(slices)) - 1
        add = self.low * int(query.sum()) - highest * int(factors[negative].sum())
        places = len(slices) + max(1, int(factors.max()).bit_length()) - 1
        carried, out, place = self.all[None, :][:0], [], 0
        while place < places or len(carried):
            terms = [carried] + [slices[k][factors >> place - k & 1 == 1]
                                 for k in range(min(place + 1, len(slices)))]
            digit, carried = _add(np.concatenate(terms))
            out.append(digit)
            place += 1
        return out, add

    def top(self, query: np.ndarray, count: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best rows without the query's own."""
        digits, add = self.scores(query)
        start, stop = np.searchsorted(self.ids, [own_id, own_id + 1])
        others = np.ones(len(self.ids), bool)
        others[start:stop] = False
        sure, tied = self.all & 0, _bitmap(others)
        for digit in digits[::-1]:
            better = sure | (tied & digit)
            found = int(np.bitwise_count(better).sum())
            if found > count:
                tied = tied & digit
            else:
                sure, tied = better, tied & ~digit
        chosen = _rows(sure)
        chosen = np.r_[chosen, _rows(tied)[:count - len(chosen)]]
        word, bit = chosen // 64, (chosen % 64).astype(np.uint64)
        scores = sum((d[word] >> bit & np.uint64(1)).astype(np.int64) << k for k, d in enumerate(digits))
        return self.ids[chosen], scores + add


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Truth values along the last axis as 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    packed = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)])
    return np.ascontiguousarray(packed).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of one place: the sum's digit there, and bitmaps to carry on."""
    carried = [terms[:0]]
    while len(terms) > 2:
        a, b, c = (terms[k:len(terms) - len(terms) % 3:3] for k in range(3))
        either = a ^ b
        carried.append(a & b | either & c)
        terms = np.concatenate([either ^ c, terms[len(terms) - len(terms) % 3:]])
    if len(terms) == 2:
        carried.append(terms[:1] & terms[1:])
        terms = terms[:1] ^ terms[1:]
    digit = terms[0] if len(terms) else np.zeros(terms.shape[1], np.uint64)
    return digit, np.concatenate(carried)


def _best(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best finds of every query."""
    order = np.lexsort((ids, -scores, asked))
    queries = asked[order]
    return order[np.arange(len(order)) - np.searchsorted(queries, queries) < count]


def _searching(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answer the queries of a share from its rows, which come before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, loose, n_loose = [], [], 0
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("values"), np.int64)
            n_rows = batch.column("asks").false_count
            if n_rows:
                loose.append((ids[:n_rows], vectors[:n_rows]))
                n_loose += n_rows
            if loose and (n_loose >= BLOCK_ROWS or n_rows < len(ids)):
                blocks.append(BitSlices(*(np.concatenate(part) for part in zip(*loose))))
                loose, n_loose = [], 0
            found = [(np.full(len(best), query), best, scores) for block in blocks
                     for query, vector in zip(ids[n_rows:].tolist(), vectors[n_rows:])
                     for best, scores in [block.top(vector, count, query)]]
            if found:
                columns = [np.concatenate(part) for part in zip(*found)]
                kept = _best(*columns, count)
                yield pa.record_batch([pa.array(c[kept]) for c in columns], names=["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 10,
                       scale: float = 1024.0) -> DataFrame:
    """The ``count`` best rows of ``vectors`` for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``, whose components x count as
    floor(scale * x).  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = vectors.select("vec_id", whole.alias("values"))
    asked = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        "vec_id", whole.alias("values"))
    n_rows, n_asked = rows.count(), asked.count()
    # Every query goes to every share of the rows.  Shares as large as the number of
    # queries keep all those copies about as small as the table itself.
    size = min(max(BLOCK_ROWS, n_asked), SHARE_ROWS)
    shares = max(1, -(-n_rows // size))
    stored = rows.select(pack_number(F.xxhash64("vec_id", "values"), F.lit(n_rows), size).cast("int").alias("share"),
                         F.lit(False).alias("asks"), "vec_id", "values")
    copies = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                          F.lit(True).alias("asks"), "vec_id", "values")
    found = (stored.unionByName(copies).repartitionById(shares, "share").sortWithinPartitions("asks")
             .select("asks", "vec_id", "values")
             .mapInArrow(_searching(count), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all others."""
    vectors = usable(read_table(spark, base_dir, "embeddings").filter("vec_id IS NOT NULL"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))
