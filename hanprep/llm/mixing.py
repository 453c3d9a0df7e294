"""Mix documents of several sources to target shares by Pareto order sampling.

Every source gets a target in words.  A document's expected number of copies
is its source's target over its source's size, times an optional preference.
The whole part of that number is granted for certain.  The fraction left over
is an inclusion probability: documents are ranked by their random odds divided
by their inclusion odds, and the first ones are taken until the source's
remaining words are reached.

The decision about a document depends only on its own columns and on one small
row per source, so applying a mix to texts needs no shuffle of the texts.

Defined cases: a null text has size 0; a null source is a source of its own,
ordered last; rows that agree in id and text share one random number and are
taken together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanprep.session import materialize
from hanprep.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 1 << 16
# Documents above this part of their source's target are drawn first, so that
# smaller ones can make up for the words by which a large one misses the target.
LARGE_PART = 0.02
# A plan of up to this many sources, about 200 bytes each, is sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   max_copies: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order take the weights in turn and share ``share``
    times all words.  A target stops at ``max_copies`` times its source's size;
    what it leaves over is shared again by weight.  Sorted by room per weight,
    the full sources come first, and the level of the others follows from sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = ((place - 1) % len(weights) + 1).cast("int")
    sources = (totals
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  turn))
               .withColumn("room", F.col("source_size") * F.lit(float(max_copies))))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    full_before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(every) - full_before) / weight_left
    return (sources
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("room"),
                                              F.col("level"))).over(every))
            .withColumn("target", F.least("room", F.coalesce(F.col("level") * F.col("weight"),
                                                             F.col("room"))))
            .drop("weight", "room", "level"))


def _expected_copies(max_copies: float) -> Column:
    """Copies a document should get on average, from its source's row."""
    each = F.coalesce(F.try_divide(F.col("target"), F.col("preferred_size")), F.lit(0.0))
    return F.least(F.lit(float(max_copies)), each * F.col("preference"))


def _with_rank(rows: DataFrame, max_copies: float) -> DataFrame:
    """Add the certain copies (``whole``), the rank in (0, 1) and its bucket."""
    chance = F.col("expected") - F.col("whole")
    odds = F.col("draw") / (1 - F.col("draw")) / F.try_divide(chance, 1 - chance)
    return (rows
            .withColumn("expected", _expected_copies(max_copies))
            .withColumn("whole", F.floor("expected").cast("int"))
            .withColumn("rank", F.when(chance > 0, odds / (1 + odds)))
            .withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS))
            .withColumn("large", F.col("size") > F.col("target") * LARGE_PART)
            .drop("expected"))


def _cut(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find per source where taking rows by rank reaches the quota.

    Sums per rank bucket find the bucket in which the quota is reached; only
    that bucket's rows are put in order.  Returns ``source_key``,
    ``last_bucket`` and ``last_rank``: rows in earlier buckets are taken, and
    rows in that bucket up to that rank.
    """
    running = Window.partitionBy("source_key").orderBy("bucket")
    reached = (rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("sum", F.sum("words").over(running))
               .join(quotas, "source_key")
               .filter(F.col("sum") > F.col("quota"))
               .groupBy("source_key")
               .agg(F.min_by(F.struct("bucket", (F.col("quota") - F.col("sum") + F.col("words"))
                                      .alias("left")), "bucket").alias("at"))
               .select("source_key", F.col("at.bucket").alias("last_bucket"), "at.left"))
    in_order = Window.partitionBy("source_key").orderBy("rank")
    last = (rows.join(reached.withColumnRenamed("last_bucket", "bucket"), ["source_key", "bucket"])
            .withColumn("sum", F.sum("size").over(in_order))
            .filter(F.col("sum") - F.col("size") / 2 <= F.col("left"))
            .groupBy("source_key").agg(F.max("rank").alias("last_rank")))
    return reached.drop("left").join(last, "source_key", "left")


def _taken(prefix: str) -> Column:
    bucket, rank = F.col(f"{prefix}_bucket"), F.col(f"{prefix}_rank")
    return F.coalesce((F.col("bucket") < bucket) | bucket.isNull()
                      | ((F.col("bucket") == bucket) & (F.col("rank") <= rank)), F.lit(False))


def _measured(docs: DataFrame, preference: Column | None, seed: int) -> list[Column]:
    """The columns a mix decides on, named apart from those of any table."""
    draw = F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(1 << 52))
    return [docs["source"].alias("source"), word_count(docs["text"]).alias("size"),
            ((draw + 0.5) / float(1 << 52)).alias("draw"),
            (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference")]


def mixing_plan(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_copies: float = 2.0) -> DataFrame:
    """One row per source with its size, its target and where its sample ends.

    ``rows`` holds ``source``, ``size``, ``draw`` and ``preference`` of every
    document.  It is read several times, so pass a stored table.
    """
    totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"))
    sources = materialize(source_targets(totals, weights, share, max_copies)
                          .withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source")))
    ranked = _with_rank(rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
                        .select("source_key", "size", "draw", "preference", "target",
                                "preferred_size"), max_copies)
    owed = (ranked.groupBy("source_key")
            .agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("quota")))
    drawn = ranked.filter(F.col("rank").isNotNull())
    # The large documents' own part of the quota, then what is left for the others.
    chance = (_expected_copies(max_copies) - F.col("whole")) * F.col("size")
    large = drawn.filter("large")
    first = materialize(_cut(large, large.groupBy("source_key").agg(F.sum(chance).alias("quota")))
                        .withColumnsRenamed({"last_bucket": "large_bucket",
                                             "last_rank": "large_rank"}))
    used = (large.join(first, "source_key", "left").filter(_taken("large"))
            .groupBy("source_key").agg(F.sum("size").alias("used")))
    left = (owed.join(used, "source_key", "left")
            .select("source_key", (F.col("quota") - F.coalesce("used", F.lit(0))).alias("quota")))
    second = (_cut(drawn.filter(~F.col("large")), left)
              .withColumnsRenamed({"last_bucket": "small_bucket", "last_rank": "small_rank"}))
    return materialize(sources.join(first, "source_key", "left")
                       .join(second, "source_key", "left").drop("source_key"))


def with_copies(rows: DataFrame, plan: DataFrame, max_copies: float = 2.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to measured rows."""
    joined = rows.join(plan.withColumnRenamed("source", "plan_source"),
                       F.col("source").eqNullSafe(F.col("plan_source")), "left")
    taken = F.when(F.col("large"), _taken("large")).otherwise(_taken("small"))
    return (_with_rank(joined, max_copies)
            .withColumn("copies", F.col("whole") + F.when(F.col("rank").isNull(), 0)
                        .otherwise(taken.cast("int")))
            .drop("plan_source", "preferred_size", "preference", "draw", "whole", "rank", "bucket",
                  "large", "large_bucket", "large_rank", "small_bucket", "small_rank"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_copies: float = 2.0, preference: Column | None = None,
                seed: int = 0) -> DataFrame:
    """Repeat or drop rows of ``docs`` so that sources reach their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its columns are kept.
    ``preference`` makes some documents of a source likelier than others.
    """
    plan = mixing_plan(materialize(docs.select(*_measured(docs, preference, seed))),
                       weights, share, max_copies)
    if plan.count() <= BROADCAST_SOURCES:  # then the texts stay where they are
        plan = F.broadcast(plan)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       *_measured(docs, preference, seed))
    return (with_copies(rows, plan, max_copies).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    docs = read_table(spark, base_dir, "documents")
    rows = materialize(docs.select("doc_id", *_measured(docs, None, 0)))
    return (with_copies(rows, mixing_plan(rows))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))
