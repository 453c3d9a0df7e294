"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves, and each half has its own codebook.  A pair of
codewords is a cell of a product grid, and each vector lives in its nearest
cell.  To find its near duplicates it also visits further cells, nearest
first, until their distance exceeds that of the nearest one by a margin.  The
margin is measured so that a wanted part of all pairs at the similarity limit
is met.  Pairs that meet are then compared exactly.

Equal vectors are compared once.  Cells of any size are compared in packs of
bounded size, and a comparison returns counts and one link for each vector
rather than pairs.

Defined cases: vectors that are null or zero, hold null or non-finite numbers
or have an unusual length, and vectors without a label, link with nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.components import connected_components
from hanprep.llm.vectors import matrix, pack_number, usable
from hanprep.session import materialize
from hanprep.sources.tables import read_table

SIMILARITY = 0.98
RECALL = 0.9999
SAMPLE_ROWS = 20_000
ROWS_PER_CELL = 64
LARGEST_CODEBOOK = 1024
PACK_ROWS = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum(0, (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1))


def _codebook(rows: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    centres = rows[chance.choice(len(rows), size, replace=False)]
    for _ in range(8):
        nearest = _distances(rows, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        filled = (counts := np.bincount(nearest, minlength=size)) > 0
        centres[filled] = sums[filled] / counts[filled, None]
    return centres


def cells_by_distance(first: np.ndarray, second: np.ndarray, margin: float) -> Iterator[tuple[int, int]]:
    """Visit cells in order of summed distance, until the sum exceeds the least by ``margin``.

    Both lists of distances are traversed in ascending order; a heap holds the
    cells that may come next.
    """
    order_1, order_2 = np.argsort(first), np.argsort(second)
    a, b = first[order_1].tolist(), second[order_2].tolist()
    limit = a[0] + b[0] + margin
    heap = [(a[0] + b[0], 0, 0)]
    while heap and heap[0][0] <= limit:
        _, i, j = heapq.heappop(heap)
        yield int(order_1[i]), int(order_2[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))


class MultiIndex:
    """Codebooks of both halves and the margin that reaches the wanted recall."""

    def __init__(self, sample: np.ndarray, size: int, similarity: float = SIMILARITY,
                 recall: float = RECALL) -> None:
        chance = np.random.default_rng(0)
        sample = _unit(sample)
        self.half = sample.shape[1] // 2
        size = min(size, len(sample))
        self.books = [_codebook(part, size, chance) for part in self._halves(sample)]
        # Partners at exactly the limit, in random directions, are the hardest to meet.
        rows = sample[chance.integers(len(sample), size=SAMPLE_ROWS)]
        aside = chance.normal(size=rows.shape)
        aside -= (aside * rows).sum(1, keepdims=True) * rows
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        partners = similarity * rows + np.sqrt(1 - similarity ** 2) * aside
        excess = np.zeros(len(rows))
        for mine, theirs, book in zip(self._halves(rows), self._halves(partners), self.books):
            away = _distances(mine, book)
            cell = _distances(theirs, book).argmin(axis=1)
            excess += away[np.arange(len(rows)), cell] - away.min(axis=1)
        self.margin = float(np.quantile(excess, recall)) + 1e-9

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    def visits(self, rows: np.ndarray) -> Iterator[list[int]]:
        """For each row its own cell, then further cells with a greater number."""
        width = len(self.books[1])
        first, second = (_distances(part, book)
                         for part, book in zip(self._halves(_unit(rows)), self.books))
        for a, b in zip(first, second):
            cells = [i * width + j for i, j in cells_by_distance(a, b, self.margin)]
            # Of two vectors that visit each other, the one in the lower cell does.
            yield [cells[0], *(c for c in cells[1:] if c > cells[0])]


def _visiting(index: MultiIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = list(index.visits(matrix(batch.column("embedding"))))
            rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
            at_home = np.concatenate([np.arange(len(c)) == 0 for c in cells] or [np.zeros(0, bool)])
            yield pa.record_batch(
                [*batch.take(pa.array(rows)).columns, pa.array([c for row in cells for c in row], pa.int64()),
                 pa.array(at_home, pa.bool_())],
                names=[*batch.schema.names, "cell", "at_home"])
    return run


def _least_linked(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The least key among those linked in each row."""
    return np.where(linked, keys, np.iinfo(np.int64).max).min(axis=1)


def _linking(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare two packs; return each linked vector's number of links and its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, same in zip(*batch.columns):
                sides = [(np.array([v["key"] for v in rows], np.int64), np.array([v["copies"] for v in rows]),
                          _unit(np.array([v["embedding"] for v in rows], np.float64)))
                         for rows in (one.as_py(), other.as_py())]
                (keys, copies, rows), (keys_2, copies_2, rows_2) = sides
                linked = rows @ rows_2.T >= similarity
                if same.as_py():
                    np.fill_diagonal(linked, False)
                group, group_2 = keys.copy(), keys_2.copy()
                while True:
                    new = np.minimum(group, _least_linked(linked, group_2))
                    new_2 = np.minimum(group_2, _least_linked(linked.T, new))
                    if (new == group).all() and (new_2 == group_2).all():
                        break
                    group, group_2 = new, new_2
                out = [(keys, linked @ copies_2, group)]
                if not same.as_py():
                    out.append((keys_2, linked.T @ copies, group_2))
                for found in out:
                    some = found[1] > 0
                    yield pa.record_batch([pa.array(column[some].astype(np.int64)) for column in found],
                                          names=["key", "links", "neighbour"])
    return run


def _packs(rows: DataFrame) -> DataFrame:
    """Gather the rows of each label and cell in packs of bounded size."""
    sizes = rows.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"))
    return (rows.join(sizes, ["label", "cell"])
            .groupBy("label", "cell", pack_number(F.col("key"), F.col("n"), PACK_ROWS).alias("pack"))
            .agg(F.sort_array(F.collect_list(F.struct("key", "copies", "embedding"))).alias("rows")))


def _vector_key(label: Column, embedding: Column) -> Column:
    return F.xxhash64(label, embedding)


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal ``label`` by the cosine of their ``embedding``.

    Returns one row per different vector with ``key``, ``n_links`` (to other
    rows) and ``component_id``, the least ``vec_id`` that links lead to.
    """
    good = usable(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL")).filter(
        F.exists("embedding", lambda x: x != 0))
    different = materialize(
        good.groupBy(_vector_key(F.col("label"), F.col("embedding")).alias("key"))
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"),
             F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    count = different.count()
    sample = (different.orderBy(F.xxhash64(F.lit("sample"), "key")).limit(SAMPLE_ROWS)
              .select("embedding").toArrow())
    named = different.select("key", "vec_id", "copies")
    if not count:
        return named.select("key", F.lit(0).cast("long").alias("n_links"),
                            F.col("vec_id").alias("component_id"))
    size = int(np.clip(np.sqrt(count / ROWS_PER_CELL), 1, LARGEST_CODEBOOK))
    index = MultiIndex(matrix(sample.column(0).combine_chunks()), size, similarity)
    fields = different.select("key", "label", "embedding", "copies")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields.schema)
    placed = materialize(fields.mapInArrow(_visiting(index), f"{schema}, cell bigint, at_home boolean"))
    homes = materialize(_packs(placed.filter("at_home")))
    others = homes.select("label", "cell", F.col("pack").alias("pack_2"), F.col("rows").alias("rows_2"))
    inside = (homes.join(others, ["label", "cell"]).filter("pack <= pack_2")
              .select("rows", "rows_2", (F.col("pack") == F.col("pack_2")).alias("same")))
    across = (_packs(placed.filter("NOT at_home")).join(others, ["label", "cell"])
              .select("rows", "rows_2", F.lit(False).alias("same")))
    found = materialize(inside.unionByName(across)
                        .mapInArrow(_linking(similarity), "key bigint, links bigint, neighbour bigint"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("key", "neighbour"))
    joined = (named.join(links, "key", "left")
              .join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    least = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return joined.join(least, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")


def vector_classes(vectors: DataFrame) -> DataFrame:
    """Links and component of every row; ``kept`` marks one vector of each component."""
    found = link_vectors(vectors)
    # Rows that can't link have no key, so that nothing is joined to them.
    rows = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(),
                                           _vector_key(F.col("label"), F.col("embedding"))).alias("key"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all stored embeddings."""
    return vector_classes(read_table(spark, base_dir, "embeddings"))
