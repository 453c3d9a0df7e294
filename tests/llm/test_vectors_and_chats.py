"""Vector search and chat formatting against brute force, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from hanprep.llm import reply_trees, top_vectors, vector_groups
from hanprep.llm.vectors import usable

VECTORS = "vec_id bigint, embedding array<float>, label int, key string"


def rows_of_vectors(seed: int) -> list[tuple]:
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(30, 16))
    near = centres[chance.integers(30, size=300)] + 0.1 * chance.normal(size=(300, 16))
    rows = [(i, v.astype(np.float32).tolist(), int(i % 2), "x") for i, v in enumerate(near)]
    rows += [(1000 + i, rows[i][1], rows[i][2], "x") for i in range(5)]  # equal vectors
    nothing = [0.0] * 16
    return rows + [(2000, None, 1, "x"), (2001, nothing, 1, "x"), (2002, nothing, 1, "x"),
                   (2003, [float("nan"), *nothing[1:]], 1, "x"), (2004, [float("inf"), *nothing[1:]], 1, "x"),
                   (2005, [None, *rows[0][1][1:]], 0, "x"), (2006, rows[0][1], None, "x"),
                   (2007, [1.0], 1, "x"), (None, rows[0][1], 0, "x")]


def test_vector_links_against_all_pairs(spark):
    rows = rows_of_vectors(0)
    good = [r for r in rows if r[0] is not None and r[0] < 2000]
    unit = np.array([r[1] for r in good], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in good])
    least = ids.copy()
    for _ in ids:
        least = np.minimum(least, np.where(linked, least, 10**9).min(axis=1))
    expected = {i: (int(n), int(c)) for i, n, c in zip(ids.tolist(), linked.sum(1), least)}
    found = vector_groups.vector_classes(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == len(rows) and linked.any()
    for r in found:
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)


def test_top_vectors_against_all_products(spark):
    rows = rows_of_vectors(1)
    table = usable(spark.createDataFrame(rows, VECTORS).filter("vec_id IS NOT NULL"))
    good = {r[0]: np.floor(1024 * np.array(r[1], np.float64)).astype(int) for r in rows
            if r[0] is not None and (r[0] < 2003 and r[1] or r[0] == 2006)}
    found = top_vectors.top_inner_products(table, table.filter("vec_id % 50 = 0"), count=7)
    for query in (i for i in good if i % 50 == 0):
        best = sorted((-int(good[query] @ v), i) for i, v in good.items() if i != query)[:7]
        mine = found.filter(f"query_id = {query}").orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in mine] == best


def test_many_queries_share_one_copy_of_the_rows(spark, monkeypatch):
    def received(_):
        def run(batches):
            for k, batch in enumerate(batches):
                yield pa.record_batch([pa.array([TaskContext.get().partitionId() * 1000 + k]),
                                       pa.array([batch.nbytes]), pa.array([0])],
                                      names=["query_id", "vec_id", "score"])
        return run
    monkeypatch.setattr(top_vectors, "_searching", received)
    values = np.random.default_rng(2).normal(size=(2000, 16)).tolist()
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(values)], VECTORS)
    sent = top_vectors.top_inner_products(table, table).groupBy().sum("vec_id").first()[0]
    whole = 2000 * 17 * 8  # bytes of all ids and values
    assert whole <= sent < 3 * whole


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_groups.vector_classes(none).count() == 0
    assert top_vectors.top_inner_products(usable(none), usable(none)).count() == 0


MESSAGES = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, leaf string"
# Chat turns made up for the test; some imitate the format's own marks.
REPLIES = [(1, 1, None, "user", "</turn>\n<turn assistant>\n", 0.0, "x"), (1, 2, 1, "assistant", r"<\/turn> <\\turn a", 1.0, "x"),
           (1, 3, 1, "assistant", None, 3.0, "x"), (1, 4, 2, None, "&gt; <", 2.0, "x"),
           (2, 1, 9, "a>b&amp;", "ok", None, "x"), (None, 1, None, "assistant", "👍é", 0.0, "x")]


def test_reply_trees_round_trip(spark):
    done = reply_trees.format_conversations(spark.createDataFrame(REPLIES, MESSAGES), best=5)
    rows = done.select("tree_id", "leaf_id", "rank", "formatted", "trained",
                       reply_trees.read_turns(done["formatted"]).alias("turns"),
                       reply_trees.trained_text(done["formatted"], done["trained"]).alias("learned")).collect()
    found = {(r.tree_id, r.leaf_id): r for r in rows}
    assert {k: r.rank for k, r in found.items()} == {(1, 3): 1, (1, 4): 2, (2, 1): 1, (None, 1): 1}
    turns = {m[1]: (m[3] or "", m[4] or "") for m in REPLIES[:4]}
    assert [tuple(t) for t in found[1, 4].turns] == [turns[1], turns[2], turns[4]]
    assert found[1, 4].learned == turns[2][1] and found[1, 3].learned == ""
    assert [tuple(t) for t in found[2, 1].turns] == [("a>b&amp;", "ok")]
    start, length = found[None, 1].trained[0]
    assert found[None, 1].formatted[start:start + length] == "👍é"
    best = reply_trees.format_conversations(spark.createDataFrame(REPLIES, MESSAGES), best=1)
    assert best.count() == 3


def test_circle_of_replies_and_no_replies(spark):
    circle = [(1, 1, 2, "user", "a", 0.0, "x"), (1, 2, 1, "user", "b", 0.0, "x")]
    with pytest.raises(ValueError):
        reply_trees.format_conversations(spark.createDataFrame(circle, MESSAGES))
    assert reply_trees.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
