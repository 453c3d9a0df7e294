"""Passages that repeat across documents, also with small changes.

Runs of five words are seeds, of which each stretch of text gives the ones
with the smallest hashes.  A seed that occurs in several documents links its
occurrences to the first one.  The links between two documents are chained in
order, with a cost for skipped words, and each chain is aligned word by word
to find where the passage begins and ends and how much of it agrees.

Linking to the first occurrence takes as many links as there are occurrences,
however common a passage is.  "First" is a fixed random order of documents.
The first document with a seed may hold only a short quote of the passage, so
pairs of seeds link to the first document that holds both, too.

Defined cases: texts that are null or shorter than a passage have none; rows
that agree in id and text count as one document.  A passage that stands twice
in one document is found twice if an earlier document holds it, too; what
only one document repeats isn't looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanprep.llm.chains import best_chains, common_length, matching_runs
from hanprep.llm.hashing import mix
from hanprep.llm.words import SHINGLE, shingle_hashes, word_hashes
from hanprep.session import drop_scratch, free_results, materialize, scratch_path
from hanprep.sources.tables import read_table

SHORTEST = 50
SIMILARITY = 0.8
WINDOW = 16
LONGEST_GAP = 24
# Words between the seeds of a chain.
MARGIN = WINDOW + SHINGLE + LONGEST_GAP
# Added and missing words that an alignment beyond a chain may be off by, and its length.
BAND = 8
REACH = SHORTEST + BAND
# Passages that are aligned at once.
GROUP = 128


def _lowest(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each window."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def text_seeds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds.

    The n-th repeat of a run of words has a hash of its own, which keeps texts
    that repeat in step together.  It also has the hash of the first one, so that
    each copy of a passage meets a document that holds it once.
    """
    hashes = shingle_hashes(word_hashes(np.frombuffer(text.encode(), np.uint8))[0])
    if len(hashes) < SHORTEST - SHINGLE:
        return hashes[:0], np.zeros(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    ranked, place = hashes[order], np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], place, 0))
    repeats = (place > first).any()
    plain = mix(hashes)
    hashes[order] = mix(ranked + (place - first).astype(np.uint64))
    chosen = _lowest(hashes)
    if not repeats:
        return hashes[chosen], chosen
    again = _lowest(plain)
    # A few words said over and over need one seed for each window's length.
    again = again[np.unique(np.c_[plain[again], (again // WINDOW).astype(np.uint64)],
                            axis=0, return_index=True)[1]]
    again = again[(plain[again] != hashes[again]) | ~np.isin(again, chosen)]
    return np.r_[hashes[chosen], plain[again]], np.r_[chosen, again]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_seeds(text.as_py()) for text in batch.column(1)]
        rows = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
        if len(rows):
            yield pa.record_batch(
                [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)), pa.array(rows),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int32))],
                names=["seed", "doc", "place"])


def _seed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each two seeds of a document that a shortest passage can hold."""
    for batch in batches:
        for doc, seeds in zip(batch.column(0).to_pylist(), batch.column(1)):
            fields = seeds.values
            place, seed = (fields.field(k).to_numpy(zero_copy_only=False) for k in range(2))
            order = np.argsort(place, kind="stable")
            place, seed = place[order], seed[order].view(np.uint64)
            pairs, places = [], []
            for step in range(1, SHORTEST):
                apart = place[step:] - place[:-step]
                if not len(apart) or apart.min() > SHORTEST:
                    break
                near = np.flatnonzero((apart >= WINDOW) & (apart <= SHORTEST))
                pairs.append(mix(mix(seed[near]) + seed[near + step]))
                places.append(place[near])
            if pairs:
                pairs, at = np.unique(np.concatenate(pairs), return_index=True)
                yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(np.full(len(pairs), doc)),
                                       pa.array(np.concatenate(places)[at].astype(np.int32))],
                                      names=["seed", "doc", "place"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain a document's links to each other document.

    Changed words leave few seeds, so a chain of one may belong to a passage.
    """
    for batch in batches:
        out: dict[str, list] = {"doc": [], "other": [], "runs": []}
        for doc, links in zip(batch.column(0).to_pylist(), batch.column(1)):
            fields = links.values
            other, place, there = (fields.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            order = np.argsort(other, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(other[order])) + 1):
                runs = matching_runs(place[part].astype(np.int64), there[part].astype(np.int64),
                                     2 * WINDOW)
                for chain in best_chains(runs, SHINGLE):
                    gaps = np.maximum(chain[1:, 0] - chain[:-1, 2], chain[1:, 1] - chain[:-1, 3])
                    for piece in np.split(chain, np.flatnonzero(gaps > MARGIN) + 1):
                        out["doc"].append(doc)
                        out["other"].append(int(other[part[0]]))
                        out["runs"].append(piece.ravel().tolist())
        yield pa.record_batch([pa.array(out["doc"], pa.int64()), pa.array(out["other"], pa.int64()),
                               pa.array(out["runs"], pa.list_(pa.int64()))],
                              names=["doc", "other", "runs"])


def _other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words around each chain from the other document."""
    last, words = None, np.zeros(0, np.uint64)
    for batch in batches:
        firsts, cuts = [], []
        for runs, text in zip(batch.column("runs").to_pylist(), batch.column("text")):
            text = text.as_py()
            if text != last:
                last, words = text, word_hashes(np.frombuffer(text.encode(), np.uint8))[0]
            first = max(0, runs[1] - REACH - BAND)
            firsts.append(first)
            cuts.append(words[first:runs[-1] + SHINGLE + REACH + BAND].tobytes())
        yield pa.record_batch([batch.column("doc"), batch.column("other_id"), batch.column("runs"),
                               pa.array(firsts, pa.int64()), pa.array(cuts, pa.binary())],
                              names=["doc", "other_id", "runs", "first", "words"])


def _reach(pairs: list[tuple[np.ndarray, np.ndarray]], cost: int) -> np.ndarray:
    """How far each two sequences agree from their start, across changed words.

    An equal word counts 1, and a changed, added or missing one ``-cost``.
    Returns rows of the length reached in the first sequence, that in the
    second and the number of equal words.
    """
    mine = np.zeros((len(pairs), REACH), np.uint64)
    theirs = np.ones((len(pairs), REACH + 2 * BAND), np.uint64)  # differs from what fills ``mine``
    for row, (a, b) in enumerate(pairs):
        mine[row, :min(len(a), REACH)] = a[:REACH]
        theirs[row, BAND:BAND + min(len(b), REACH + BAND)] = b[:REACH + BAND]
    # A value holds the score and, in its last ten bits, the number of equal words.
    shifts, change = np.arange(2 * BAND + 1), cost << 10
    added = (shifts * change).astype(np.int32)
    values = np.where(shifts < BAND, -1 << 24, -(shifts - BAND) * change).astype(np.int32)
    values = np.repeat(values[None], len(pairs), axis=0)
    best, ends = np.zeros(len(pairs), np.int32), np.zeros((len(pairs), 2), np.int64)
    for i in range(REACH):
        same = mine[:, i, None] == theirs[:, i:i + len(shifts)]
        after = values + np.where(same, 1025, -change).astype(np.int32)
        after[:, :-1] = np.maximum(after[:, :-1], values[:, 1:] - change)
        values = np.maximum.accumulate(after + added, axis=1) - added
        top = values.max(axis=1)
        better = np.flatnonzero(top > best)
        best[better] = top[better]
        ends[better, 0] = i + 1
        ends[better, 1] = i + 1 - BAND + values[better].argmax(axis=1)
    return np.c_[ends, best & 1023]


def _inside(mine: np.ndarray, theirs: np.ndarray, runs: np.ndarray) -> tuple[int, int]:
    """Number of equal words between a chain's ends, and the words compared."""
    equal = longer = 0
    for k, (a, b, last_a, last_b) in enumerate(runs.tolist()):
        equal += int((mine[a:last_a + SHINGLE] == theirs[b:last_b + SHINGLE]).sum())
        longer += last_a + SHINGLE - a
        if k + 1 < len(runs):
            gap_a = mine[last_a + SHINGLE:runs[k + 1, 0]]
            gap_b = theirs[last_b + SHINGLE:runs[k + 1, 1]]
            equal += common_length(gap_a, gap_b)
            longer += max(len(gap_a), len(gap_b))
    return equal, longer


def align(chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[int, int, float]]:
    """First and last word (exclusive) of chained passages, and the part that agrees.

    A chain comes with the words of both documents.  Where a passage would be
    too short, its ends may hold as many changed words as equal ones.
    """
    sides = []
    for mine, theirs, runs in chains:
        x, y = int(runs[0, 0]), int(runs[0, 1])
        end_x, end_y = int(runs[-1, 2]) + SHINGLE, int(runs[-1, 3]) + SHINGLE
        sides += [(mine[max(0, x - REACH):x][::-1], theirs[max(0, y - REACH - BAND):y][::-1]),
                  (mine[end_x:end_x + REACH], theirs[end_y:end_y + REACH + BAND])]
    reached = _reach(sides, 3).reshape(-1, 2, 3)
    spans = np.array([runs[-1, 2] + SHINGLE - runs[0, 0] for _, _, runs in chains])
    short = np.flatnonzero(spans + reached[:, :, 0].sum(axis=1) < SHORTEST)
    if len(short):
        reached[short] = _reach([sides[2 * i + k] for i in short for k in (0, 1)], 1).reshape(-1, 2, 3)
    out = []
    for (mine, theirs, runs), (left, right), span in zip(chains, reached.tolist(), spans.tolist()):
        first, last = int(runs[0, 0]) - left[0], int(runs[0, 0]) + span + right[0]
        if last - first < SHORTEST:
            out.append((first, last, 0.0))
            continue
        equal, longer = _inside(mine, theirs, runs)
        longer += max(left[:2]) + max(right[:2])
        out.append((first, last, (equal + left[2] + right[2]) / longer))
    return out


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each chain and give the passage's place in the document's characters."""
    last = None
    for whole in batches:
        for at in range(0, whole.num_rows, GROUP):
            batch = whole.slice(at, GROUP)
            chains, places, out = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("doc", "other_id", "runs", "first", "words")]
            for doc, other, runs, first, theirs, text in zip(*columns, batch.column("text")):
                text = text.as_py()
                if text != last:
                    last, raw = text, text.encode()
                    words, starts, ends = word_hashes(np.frombuffer(raw, np.uint8))
                chain = np.array(runs, np.int64).reshape(-1, 4)
                chain[:, [1, 3]] -= first
                chains.append((words, np.frombuffer(theirs, np.uint64), chain))
                places.append((doc, other, raw, starts, ends))
            for (doc, other, text, begins, stops), (a, b, agree) in zip(places, align(chains)):
                if b - a >= SHORTEST and agree >= SIMILARITY:
                    start = len(text[:begins[a]].decode())
                    out.append((doc, other, start, start + len(text[begins[a]:stops[b - 1]].decode()),
                                b - a, min(1.0, agree)))
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.record_batch([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)],
                                  names=["doc", "other_id", "start", "end", "n_words", "similarity"])


def _document_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _stored(rows: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write rows of numbers as columns, which take less room than a checkpoint."""
    rows.write.option("compression", compression).parquet(path)
    return rows.sparkSession.read.parquet(path)


def _first_links(seeds: DataFrame) -> DataFrame:
    """Link each place of a seed to the first document that holds it."""
    first = (seeds.groupBy("seed").agg(F.min(F.struct("doc", "place")).alias("first"))
             .select("seed", F.col("first.doc").alias("other"), F.col("first.place").alias("there")))
    return (seeds.join(first, "seed").filter("doc != other")
            .select("doc", "other", "place", "there"))


def find_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document holds too.

    Returns ``doc``, the key of the document, ``doc_id``, ``other_id``, the
    other document's id, ``start`` and ``end`` in characters, ``n_words`` and
    ``similarity``.
    """
    spark = docs.sparkSession
    free_results(spark)  # what earlier work left behind would take room beside the seeds
    texts = docs.filter(F.col("text").isNotNull()).select(
        _document_key(F.col("doc_id"), F.col("text")).alias("doc"),
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_seeds, *rest = [scratch_path(spark, n) for n in ("seeds", "shared-seeds", "seed-pairs")]
    seeds = _stored(texts.select("doc", "text")
                    .mapInArrow(_seeds, "seed bigint, doc bigint, place int"), all_seeds, "none")
    common = seeds.groupBy("seed").count().filter("count > 1")
    shared = _stored(seeds.join(common, "seed"), rest[0])
    drop_scratch(spark, all_seeds)
    # With two holders, the first one is the only partner.
    pairs = (shared.filter("count > 2").groupBy("doc")
             .agg(F.collect_list(F.struct("place", "seed")).alias("seeds"))
             .mapInArrow(_seed_pairs, "seed bigint, doc bigint, place int"))
    links = (_first_links(shared).unionByName(_first_links(_stored(pairs, rest[1])))
             .groupBy("doc").agg(F.collect_list(F.struct("other", "place", "there")).alias("links")))
    chains = materialize(links.mapInArrow(_chains, "doc bigint, other bigint, runs array<bigint>"))
    for path in rest:
        drop_scratch(spark, path)
    free_results(spark)

    wanted = chains.select(F.explode(F.array("doc", "other")).alias("doc")).distinct()
    path = scratch_path(spark, "chained-texts")
    (texts.join(wanted, "doc").dropDuplicates(["doc"])
     .write.option("compression", "zstd").parquet(path))
    known = spark.read.parquet(path)
    free_results(spark)
    # Stored, so that the texts of one side are off the disks before those of the other are sent.
    words_path = scratch_path(spark, "other-words")
    theirs = _stored(
        chains.join(known.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_id"), "text"), "other")
        .select("doc", "other_id", "runs", "text")
        .mapInArrow(_other_words, "doc bigint, other_id bigint, runs array<bigint>, "
                                  "first bigint, words binary"), words_path)
    free_results(spark)
    found = (theirs.join(known.select("doc", "text"), "doc")
             .mapInArrow(_passages, "doc bigint, other_id bigint, start bigint, end bigint, "
                                    "n_words bigint, similarity double"))
    # Links of repeated words may lead to parts of a passage as well as to all of it.
    wider = (Window.partitionBy("doc", "other_id").orderBy("start", F.desc("end"), F.desc("similarity"))
             .rowsBetween(Window.unboundedPreceding, -1))
    found = (found.withColumn("reached", F.max("end").over(wider))
             .filter("reached IS NULL OR end > reached"))
    passages = materialize(found.join(known.select("doc", "doc_id"), "doc")
                           .select("doc", "doc_id", "other_id", "start", "end", "n_words", "similarity"))
    for done in (path, words_path):
        drop_scratch(spark, done)
    free_results(spark)
    return passages


def _without(text: str | None, spans: list | None) -> str | None:
    """A text without the characters of some spans, which may overlap."""
    if not text or spans is None or not len(spans):
        return text
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def cut_passages(docs: DataFrame) -> DataFrame:
    """Remove repeated passages, each of which stays in the document that is first.

    Documents of which nothing but white space is left go; all columns stay.
    """
    cuts = (find_passages(docs).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
            .withColumnRenamed("doc", "cut_doc"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, _without)
    cut = cut.asNondeterministic()  # else the filter below would cut every text once more
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       _document_key(docs["doc_id"], docs["text"]).alias("doc"))
    rows = rows.join(cuts, F.col("doc") == F.col("cut_doc"), "left")
    changed = (rows.filter("spans IS NOT NULL")
               .withColumn("document", F.col("document").withField("text", cut("document.text", "spans")))
               .filter(F.col("document.text").rlike(r"\S")))
    return (rows.filter("spans IS NULL").select("document.*")
            .unionByName(changed.select("document.*")))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passages of documents that an earlier document holds too."""
    return find_passages(read_table(spark, base_dir, "documents")).drop("doc")
