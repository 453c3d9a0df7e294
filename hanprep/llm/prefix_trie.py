"""The tree of beginnings that conversations share, for storing and training on them once.

A conversation may be given by reference: it opens with the first turns of
another conversation, its base, and goes on with turns of its own.  Such texts are
never put together.  Each stored turn adds a term to a running sum, and the
sum over any stretch of turns is its fingerprint: the sum up to its end less the
one up to its start, moved by a power of the base number to the place where the stretch
stands.  Fingerprints of a head and of a tail combine to that of the
whole, so every beginning of every conversation gets one from the stored sums.

Beginnings of equal depth and fingerprint are one node.  All members of a node
must come from one parent node and refer to stored turns of equal content (by
SHA-256), or the job fails; then equal fingerprints mean equal turns
all the way up.

Sums along a conversation are taken in blocks of turns, and sums over a subtree
by grouping, so neither a long conversation nor a beginning that most
conversations share meets in one task.  Only the ids that end at a node pass
through one task, a few at a time, as their digest needs them in order.

Defined cases: turns are ordered by ``turn``, null first, then by role and
text; repeated turns count each time; a null role or text is an empty one; rows
without a ``conv_id`` are left out; no conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanprep.llm.hashing import mix
from hanprep.operators.ordering import number_rows
from hanprep.session import materialize

PRIME = 2**31 - 1
BASES = (1_000_003, 998_244_353, 1_234_567_891)
BLOCK = 10_000
NODE = ["depth", "mark"]
NO_TURNS = [0] * len(BASES)


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """Powers modulo ``PRIME``; a negative exponent divides."""
    left = exponents % (PRIME - 1)
    result, factor = np.ones(len(left), np.int64), base
    while left.any():
        result = np.where(left & 1, result * factor % PRIME, result)
        left, factor = left >> 1, factor * factor % PRIME
    return result


def _moved(residues: Column, places: Column) -> Column:
    """Residues times the power of their base number that moves them by some places."""
    @F.arrow_udf("array<bigint>")
    def move(residues: pa.Array, places: pa.Array) -> pa.Array:
        values, by = residues.flatten().to_numpy().reshape(-1, len(BASES)), places.to_numpy()
        moved = np.stack([column * _powers(base, by) % PRIME
                          for column, base in zip(values.T, BASES)], axis=1)
        bounds = np.arange(0, moved.size + 1, len(BASES), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(moved.ravel()))
    return move(residues, places.cast("long"))


def _combine(sign: int, a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(PRIME)))


def running_sums(rows: DataFrame, place: str, *names: str) -> DataFrame:
    """Replace columns by their sums over a conversation's rows up to ``place``.

    Sums are taken within blocks of places, then raised by the totals of earlier blocks.
    """
    rows = rows.withColumn("block", F.expr(f"{place} div {BLOCK}"))
    inside = (Window.partitionBy("conv_id", "block").orderBy(place)
              .rowsBetween(Window.unboundedPreceding, 0))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("conv_id", "block").agg(*[F.sum(n).alias(f"{n}_before") for n in names])
              .withColumns({f"{n}_before": F.coalesce(F.sum(f"{n}_before").over(before), F.lit(0))
                            for n in names}))
    return (rows.withColumns({n: F.sum(n).over(inside) for n in names})
            .join(totals, ["conv_id", "block"])
            .withColumns({n: F.col(n) + F.col(f"{n}_before") for n in names})
            .drop("block", *[f"{n}_before" for n in names]))


def stored_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place (from 1), content digest and words, and the fingerprints up to and before it."""
    known = (turns.filter("conv_id IS NOT NULL")
             .select("conv_id", "turn", *[F.coalesce(n, F.lit("")).alias(n) for n in ("role", "text")]))
    content = F.concat(F.length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    placed = (number_rows(known, ["conv_id"], ["turn", "role", "text"], "place")
              .select("conv_id", "place", F.unhex(F.sha2(content, 256)).alias("digest"),
                      F.size(words).cast("long").alias("words")))
    terms = _moved(F.array(*[F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(PRIME))
                             for i in range(len(BASES))]), F.col("place"))
    names = [f"sum{i}" for i in range(len(BASES))]
    placed = materialize(placed.withColumn("term", terms)
                         .withColumns({n: F.col("term")[i] for i, n in enumerate(names)}))
    upto = F.array(*[F.pmod(n, F.lit(PRIME)) for n in names])
    return (running_sums(placed, "place", *names).withColumn("upto", upto)
            .withColumn("before", _combine(-1, F.col("upto"), F.col("term")))
            .drop("term", *names))


def _joined_plan(stored: DataFrame, heads: DataFrame) -> DataFrame:
    """For each conversation, the turns it takes from its base and itself, and what to add to fingerprints."""
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("own"))
    base = sizes.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base_turns"))
    ends = stored.select("conv_id", "place", "upto")
    head_end = ends.toDF("base_id", "taken", "head_mark")
    skipped = ends.toDF("conv_id", "head_turns", "skipped_mark")
    nothing = F.array(*map(F.lit, NO_TURNS)).cast("array<bigint>")
    return (sizes.join(heads.select("conv_id", "base_id", F.col("head_turns").cast("long")), "conv_id", "left")
            .withColumn("head_turns", F.coalesce("head_turns", F.lit(0)))
            .join(base, "base_id", "left")
            .withColumn("taken", F.least("head_turns", F.coalesce("base_turns", F.lit(0))))
            .join(head_end, ["base_id", "taken"], "left").join(skipped, ["conv_id", "head_turns"], "left")
            .select("conv_id", "base_id", "head_turns", "taken",
                    (F.col("taken") + F.greatest(F.col("own") - F.col("head_turns"), F.lit(0))).alias("size"),
                    F.coalesce("head_mark", nothing).alias("head_mark"),
                    F.coalesce("skipped_mark", nothing).alias("skipped_mark")))


def beginnings(stored: DataFrame, heads: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its length, fingerprint and last turn, and its parent's fingerprint."""
    plan = materialize(_joined_plan(stored, heads))
    columns = ["conv_id", "depth", "mark", "parent_mark", "digest", "words", (F.col("depth") == F.col("size")).alias("whole")]
    head = (plan.filter("taken > 0").select("conv_id", "base_id", "taken", "size")
            .join(stored.withColumnsRenamed({"conv_id": "base_id", "place": "depth", "upto": "mark",
                                             "before": "parent_mark"}), "base_id")
            .filter("depth <= taken").select(*columns))

    def whole_mark(stretch: str) -> Column:
        own = _combine(-1, F.col(stretch), F.col("skipped_mark"))
        return _combine(1, F.col("head_mark"), _moved(own, F.col("taken") - F.col("head_turns")))
    tail = (stored.join(plan, "conv_id").filter("place > head_turns")
            .withColumn("depth", F.col("taken") + F.col("place") - F.col("head_turns"))
            .withColumn("mark", whole_mark("upto")).withColumn("parent_mark", whole_mark("before"))
            .select(*columns))
    none = F.array(*map(F.lit, NO_TURNS)).cast("array<bigint>")
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("mark"),
                       F.lit(None).cast("array<bigint>").alias("parent_mark"),
                       F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("words"),
                       (F.col("size") == 0).alias("whole"))
    return root.unionByName(head).unionByName(tail)


def _same(name: str) -> Column:
    return F.min(name).eqNullSafe(F.max(name))


def _nodes(members: DataFrame) -> DataFrame:
    """One row for each distinct beginning, with its members' number and smallest id."""
    clash = F.raise_error(F.lit("different turns have equal fingerprints; change BASES"))
    return (members.groupBy(*NODE)
            .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                 F.max("words").alias("words"), F.min("parent_mark").alias("parent_mark"),
                 (_same("digest") & _same("parent_mark")).alias("equal"))
            .withColumn("n_convs", F.when(F.col("equal"), F.col("n_convs")).otherwise(clash.cast("long")))
            .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("equal", "words"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each node, which come one after another."""
    schema = pa.schema([("depth", pa.int64()), ("mark", pa.list_(pa.int64())), ("ends_sha256", pa.string())])
    node, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        for depth, mark, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if (depth, mark) == node:
                digest.update(f",{conv_id}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (depth, mark), hashlib.sha256(str(conv_id).encode())
        if done:
            yield pa.record_batch(list(map(list, zip(*done))), schema=schema)
            done = []
    if node:
        yield pa.record_batch([[node[0]], [node[1]], [digest.hexdigest()]], schema=schema)


def prefix_trie(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes of all beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``heads`` has
    at most one row for a conversation: its first ``head_turns`` turns are
    replaced by those of ``base_id`` (fewer, if that has fewer).

    Returns for each node ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree), ``saved_tokens`` (words of repeated turns in its
    subtree that storing each node once saves) and ``ends_sha256`` (digest of
    the ids of the conversations that end there).
    """
    members = materialize(beginnings(materialize(stored_turns(turns)), heads))
    nodes = _nodes(members)
    children = (nodes.filter("depth > 0").groupBy(F.col("depth") - 1, "parent_mark")
                .agg(F.count(F.lit(1)).alias("n_children")).toDF(*NODE, "n_children"))
    nodes = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    # A node's subtree holds the nodes that its members stand for, but for those above it.
    stands = nodes.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"),
                                          F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = (members.select("conv_id", *NODE).join(stands, "conv_id").groupBy(*NODE)
             .agg(F.sum("all_saved").alias("all_saved"), F.sum("leaves").alias("n_leaves")))
    above = (running_sums(nodes.select("conv_id", *NODE, "saved", F.col("saved").alias("upto")), "depth", "upto")
             .select(*NODE, (F.col("upto") - F.col("saved")).alias("saved_above")))
    ends = (members.filter("whole").select(*NODE, "conv_id").repartition(*NODE)
            .sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest_ids, "depth bigint, mark array<bigint>, ends_sha256 string"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent_mark"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, NODE).join(above, NODE).join(ends, NODE, "left")
            .join(parents, ["depth", "parent_mark"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
