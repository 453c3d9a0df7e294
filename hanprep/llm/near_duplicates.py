"""Classes of near-copied texts from dart MinHash signatures.

A text is a weighted set of five-word runs, each weighing as often as it
occurs.  Darts arrive at random times, fixed by hashes, on every unit of
weight; each dart has a coordinate, and a signature keeps the first dart of
every coordinate.  Two texts agree in a coordinate with a probability equal to
their weighted Jaccard similarity.  Large texts need few darts for each run, so
signing takes little more than reading.

Texts whose signatures agree in a band are compared exactly.  A band may hold
very many near copies, so its texts are first compared with one of them only.
After that, texts of a band that are still in different classes are all
compared with each other, so no link between different texts is lost.

Defined cases: texts without a word, and null texts, are in no class with
others; equal texts are in one class; a class is named after its smallest
``doc_id``; rows without an id follow their text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.components import connected_components
from hanprep.llm.hashing import mix
from hanprep.llm.vectors import pack_number
from hanprep.llm.words import text_shingles
from hanprep.session import drop_scratch, free_results, materialize, scratch_path
from hanprep.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 25, 7
PACK_TEXTS = 256
COLUMNS = 8192


def dart_signature(units: np.ndarray, size: int) -> np.ndarray:
    """The first dart of each of ``size`` coordinates over units of weight.

    Time is cut into spans of length 1, in each of which darts arrive on a unit
    on their own, so that all units and spans are drawn together.
    """
    # Enough time for all coordinates to be hit in most cases; else twice that.
    horizon = (size * math.log(size) + 2 * size) / len(units)
    while True:
        spans = math.ceil(horizon)
        start = np.repeat(np.arange(spans, dtype=np.float64), len(units))
        alive = np.tile(units, spans)
        if spans > 1:
            alive = mix(alive + start.astype(np.uint64))
        else:
            alive = mix(alive)
        time, times, darts, k = start, [], [], 0
        while len(alive):
            k += 1
            dart = mix(alive + np.uint64(k))
            # The upper bits of a dart are its time, the lower ones its coordinate.
            time = time - np.log(((dart >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0**40)
            hit = np.flatnonzero(time < np.minimum(start + 1, horizon))
            time, start, alive = time[hit], start[hit], alive[hit]
            times.append(time)
            darts.append(dart[hit])
        late_first = np.argsort(-np.concatenate(times))
        dart = np.concatenate(darts)[late_first]
        signature, found = np.zeros(size, np.uint64), np.zeros(size, bool)
        coordinate = (dart & np.uint64(0xFFFFFF)).astype(np.int64) % size
        signature[coordinate] = dart  # the earliest is written last and stays
        found[coordinate] = True
        if found.all():
            return signature
        horizon *= 2


def band_hashes(text: str, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash for each band of a text's signature; none for a text without words."""
    units = text_shingles(text)
    if not len(units):
        return np.zeros(0, np.int64)
    signature = dart_signature(units, bands * rows).reshape(bands, rows)
    total = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        total = mix(total) + signature[:, k]
    return mix(total).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = [band_hashes(text.as_py()) for text in batch.column(2)]
        ends = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
        yield pa.record_batch(
            [batch.column(0), batch.column(1),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(
                 bands or [np.zeros(0, np.int64)])))],
            names=["doc_id", "text_key", "bands"])


def _short_units(text: str) -> bytes:
    """A text's word runs as sorted 32-bit hashes, which suffice to compare two texts."""
    return np.unique((text_shingles(text) >> np.uint64(32)).astype(np.uint32)).tobytes()


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array([_short_units(t.as_py()) for t in batch.column(1)],
                                                         pa.binary())], names=["text_key", "units"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts are similar enough."""
    for batch in batches:
        keep = []
        for first, second in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = (np.frombuffer(x, np.uint32) for x in (first, second))
            shared = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(shared >= SIMILARITY * (len(one) + len(other) - shared))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shared_units(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many units each text of one list shares with each of the other."""
    flat = [np.concatenate(side) for side in (one, other)]
    rows = [np.repeat(np.arange(len(side)), [len(u) for u in side]) for side in (one, other)]
    common = np.intersect1d(*flat)
    total = np.zeros((len(one), len(other)), np.float32)
    for start in range(0, len(common), COLUMNS):
        part, sides = common[start:start + COLUMNS], []
        for values, row, side in zip(flat, rows, (one, other)):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            here = part[at] == values
            sides.append(np.zeros((len(side), len(part)), np.float32))
            sides[-1][row[here], at[here]] = 1
        total += sides[0] @ sides[1].T
    return total


def _compare_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of two packs across classes; return linked classes once each."""
    for batch in batches:
        for packs in zip(*batch.columns):
            sides = [([t["class_key"] for t in pack], [np.frombuffer(t["units"], np.uint32) for t in pack])
                     for pack in (p.as_py() for p in packs)]
            names, codes = np.unique(np.array([c.hex() for c in sides[0][0] + sides[1][0]]), return_inverse=True)
            most = np.bincount(codes).argmax()
            code = np.split(codes, [len(sides[0][0])])
            linked = set()
            # Texts of the largest class aren't compared with each other.
            for mine, theirs in ((code[0] != most, code[1] >= 0), (code[0] == most, code[1] != most)):
                rows, columns = np.flatnonzero(mine), np.flatnonzero(theirs)
                if not len(rows) or not len(columns):
                    continue
                one, other = [sides[0][1][i] for i in rows], [sides[1][1][i] for i in columns]
                shared = _shared_units(one, other)
                union = np.add.outer([len(u) for u in one], [len(u) for u in other]) - shared
                x, y = np.nonzero(shared >= SIMILARITY * union)
                linked.update(zip(code[0][rows[x]].tolist(), code[1][columns[y]].tolist()))
            pairs = [(bytes.fromhex(names[a]), bytes.fromhex(names[b])) for a, b in linked if a != b]
            yield pa.record_batch([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)],
                                  names=["class_a", "class_b"])


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Check pairs ``a``, ``b`` of text keys on their whole sets of word runs."""
    sides = (pairs.join(texts.select(F.col("text_key").alias("b"), F.col("units").alias("units_b")), "b")
             .join(texts.select(F.col("text_key").alias("a"), F.col("units").alias("units_a")), "a")
             .select("a", "b", "units_a", "units_b"))
    return materialize(sides.mapInArrow(_compare, "a binary, b binary"))


def _link_packs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Link classes by comparing all texts that bands hold together, directly or in turn.

    ``members`` has ``band``, ``text_key`` and ``class_key``.  Texts go in packs
    of bounded size, and each pack meets those of its family.
    """
    least = members.groupBy("band").agg(F.min("text_key").alias("least"))
    family = connected_components(members.join(least, "band").select("text_key", "least"))
    family = family.select(F.col("node").alias("text_key"), F.col("component").alias("family"))
    sizes = family.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    packs = materialize(
        members.select("text_key", "class_key").distinct().join(family, "text_key").join(sizes, "family")
        .join(texts, "text_key")
        .groupBy("family", pack_number(F.col("text_key"), F.col("n"), PACK_TEXTS).alias("pack"))
        .agg(F.collect_list(F.struct("class_key", "units")).alias("texts")))
    others = packs.select("family", F.col("pack").alias("pack_2"), F.col("texts").alias("texts_2"))
    return materialize(packs.join(others, "family").filter("pack <= pack_2").select("texts", "texts_2")
                       .mapInArrow(_compare_packs, "class_a binary, class_b binary"))


def text_classes(docs: DataFrame) -> DataFrame:
    """Find which texts of ``docs`` (``doc_id``, ``text``) are near copies.

    Returns one row per different text with ``text_key``, ``class_key`` (the
    key of one text of its class) and ``first_id`` (the text's smallest id).
    """
    keyed = docs.filter(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"),
        "text")
    signed = keyed.mapInArrow(_sign, "doc_id bigint, text_key binary, bands array<bigint>")
    texts = materialize(signed.filter(F.size("bands") > 0).groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    firsts = texts.select("text_key", "first_id")

    members = texts.select("text_key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().filter("count > 1").select("band")
    members = materialize(members.join(shared, "band"))
    # Only texts that share a band are ever read again: one row of each is stored.
    compared = members.select("text_key").distinct().join(firsts, "text_key")
    path = scratch_path(docs.sparkSession, "compared-texts")
    (keyed.join(compared, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
     .select("text_key", "text").mapInArrow(_measure, "text_key binary, units binary")
     .write.option("compression", "none").parquet(path))
    whole = docs.sparkSession.read.parquet(path)
    classes = materialize(compared.select("text_key", F.col("text_key").alias("class_key")))
    before, turn = float("inf"), 0
    while True:
        sorted_in = materialize(members.join(classes, "text_key"))
        bands = (sorted_in.groupBy("band", "class_key").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("band").agg(F.count(F.lit(1)).alias("classes"),
                                      ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
                 .filter("classes > 1"))
        open_bands = materialize(bands)
        left = open_bands.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        rest = sorted_in.join(open_bands.select("band"), "band")
        # One text of each band goes on standing for it while that at least
        # halves the pairs left; then all of these are compared, pack by pack.
        last = left > before / 2
        if last:
            linked = _link_packs(rest, whole)
        else:
            # All bands rank texts alike, so that most bands of a text choose the same one.
            chosen = F.struct(F.xxhash64(F.lit(turn), "text_key").alias("place"),
                              F.col("text_key").alias("b"), F.col("class_key").alias("class_b"))
            pivots = rest.groupBy("band").agg(F.min(chosen).alias("pivot")).select("band", "pivot.*")
            pairs = materialize(rest.join(pivots, "band").filter("class_key != class_b")
                                .select(F.least("text_key", "b").alias("a"), F.greatest("text_key", "b").alias("b"))
                                .distinct())
            linked = (_similar(pairs, whole)
                      .join(classes.select(F.col("text_key").alias("a"), F.col("class_key").alias("class_a")), "a")
                      .join(classes.select(F.col("text_key").alias("b"), F.col("class_key").alias("class_b")), "b")
                      .select("class_a", "class_b"))
        merged = connected_components(linked)
        classes = materialize(classes.join(merged.withColumnRenamed("node", "class_key"), "class_key", "left")
                              .select("text_key", F.coalesce("component", "class_key").alias("class_key")))
        if last:
            break
        before, turn = left, turn + 1
        del sorted_in, bands, open_bands, rest, pivots, pairs, linked, merged
        free_results(docs.sparkSession)
    drop_scratch(docs.sparkSession, path)
    return firsts.join(classes, "text_key", "left").select(
        "text_key", "first_id", F.coalesce("class_key", "text_key").alias("class_key"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id among near copies; ``kept`` marks its rows.
    """
    classes = text_classes(docs)
    names = classes.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    named = classes.join(names, "class_key").select(F.col("text_key").alias("key"), "class_id")
    rows = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"))
    class_id = F.coalesce("class_id", "doc_id")
    return (rows.join(named, F.col("text_key") == F.col("key"), "left")
            .select("doc_id", class_id.alias("class_id"),
                    F.col("doc_id").eqNullSafe(class_id).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one row of each class of near copies, with all its columns."""
    classes = text_classes(docs)
    free_results(docs.sparkSession)
    best = (classes.groupBy("class_key")
            .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("best"))
            .select(F.col("best.text_key").alias("text_key"), F.col("best.first_id").alias("id"),
                    F.lit(True).alias("stays")))
    # Texts without a word have no class, and all their rows stay.
    marks = classes.select("text_key").join(best, "text_key", "left").withColumnRenamed("text_key", "key")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       _text_key(docs["text"]).alias("text_key"),
                       docs["doc_id"].cast("long").alias("doc_id"))

    def chosen(some: DataFrame) -> DataFrame:
        return (some.join(marks, F.col("text_key") == F.col("key"), "left")
                .filter("key IS NULL OR (stays AND doc_id <=> id)"))

    # Rows that repeat both id and text are rare, and only they are compared.
    repeated = materialize(rows.groupBy("text_key", "doc_id").count().filter("count > 1")
                           .join(classes.select("text_key"), "text_key", "left_semi")
                           .select(F.col("text_key").alias("key2"), F.col("doc_id").alias("id2")))
    if repeated.isEmpty():
        return chosen(rows).select("document.*")
    same = (F.col("text_key") == F.col("key2")) & F.col("doc_id").eqNullSafe(F.col("id2"))
    return (chosen(rows.join(repeated, same, "left_anti")).select("document.*")
            .unionByName(chosen(rows.join(repeated, same, "left_semi"))
                         .dropDuplicates(["text_key"]).select("document.*")))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))
