"""Generated pairs whose answer or feedback breaks the length limits of its job.

The prompts of a job ask for answers and feedback of a certain length, which a
model may ignore.  Pairs beyond the limits are kept apart from those fit for
training, and their share tells how well a prompt works.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.text import WHITESPACE_CLASS
from hanprep.operators.calllog import SLOT_KEY, slot_outcomes
from hanprep.plans.generation_log import REQUESTS_CTE
from hanprep.session import scratch_path
from hanprep.sources.tables import GENERATION_CALLS, read_table


class AnswerLimit(NamedTuple):
    """Limits of one job's answers, at one quality level or at all (None)."""
    job: str
    level: int | None = None
    chars: int | None = None
    most_sentences: int | None = None
    least_sentences: int = 0


ANSWER_LIMITS = (
    AnswerLimit("v2", chars=400, most_sentences=3),
    AnswerLimit("v3", 1, most_sentences=2),
    AnswerLimit("v3", 2, most_sentences=3),
    AnswerLimit("v3", 3, most_sentences=4, least_sentences=3),
    AnswerLimit("v3", 4, most_sentences=5, least_sentences=3),
)
FEEDBACK_CHARS = {"v1": 500, "v2": 500, "v3": 480}


def sentence_count(text: Column) -> Column:
    """Sentences of a stripped text.

    One ends at ``.``, ``?`` or ``!`` before white space or the text's end;
    what follows the last end is a sentence, too.
    """
    ends = F.regexp_count(text, F.lit(rf"[.?!](?={WHITESPACE_CLASS}|\z)"))
    return ends + F.when(text.rlike(r"[^.?!]\z"), 1).otherwise(0)


def _answer_ok(limit: AnswerLimit) -> Column:
    concerned = F.col("job") == limit.job
    if limit.level is not None:
        concerned &= F.col("level").eqNullSafe(F.lit(limit.level))
    kept = F.col("answer_sentences") >= limit.least_sentences
    if limit.most_sentences is not None:
        kept &= F.col("answer_sentences") <= limit.most_sentences
    if limit.chars is not None:
        kept &= F.col("answer_chars") <= limit.chars
    return ~concerned | kept


def check_lengths(slots: DataFrame) -> DataFrame:
    """Measure the pairs of succeeding slots and tell which limits they keep.

    ``slots`` comes from ``slot_outcomes``.  Adds to the slot's key and texts
    ``answer_chars``, ``answer_sentences``, ``feedback_chars``, ``answer_ok``
    and ``feedback_ok``.
    """
    measured = slots.filter("ok").select(
        "job", *SLOT_KEY, F.col("answer_text").alias("answer"), F.col("feedback_text").alias("feedback"),
        F.length("answer_text").alias("answer_chars"),
        sentence_count(F.col("answer_text")).alias("answer_sentences"),
        F.length("feedback_text").alias("feedback_chars"))
    too_long = [(F.col("job") == job) & (F.col("feedback_chars") > most)
                for job, most in FEEDBACK_CHARS.items()]
    return (measured
            .withColumn("answer_ok", functools.reduce(Column.__and__, map(_answer_ok, ANSWER_LIMITS)))
            .withColumn("feedback_ok", ~functools.reduce(Column.__or__, too_long)))


def limit_shares(checked: DataFrame) -> DataFrame:
    """The share of pairs beyond the limits, per job and level."""
    beyond = F.count_if(~(F.col("answer_ok") & F.col("feedback_ok")))
    return (checked.groupBy("job", "level").agg(F.count(F.lit(1)).alias("pairs"), beyond.alias("beyond"))
            .withColumn("share", F.col("beyond") / F.col("pairs")))


def length_limit_check(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Pairs of all runs that break a length limit of their job.

    Writes under ``output`` (default: a new folder in the shared checkpoint
    folder) all pairs, with those fit for training in ``pairs/within=true`` and
    the others in ``pairs/within=false``, and the shares per job and level in
    ``shares``.
    """
    root = output or scratch_path(spark, "length-limits")
    checked = check_lengths(slot_outcomes(read_table(spark, base_dir, GENERATION_CALLS)))
    checked = checked.withColumn("within", F.col("answer_ok") & F.col("feedback_ok"))
    checked.write.partitionBy("within").parquet(f"{root}/pairs")
    stored = spark.read.schema(checked.schema).parquet(f"{root}/pairs")
    limit_shares(stored).write.parquet(f"{root}/shares")
    return stored.filter("NOT within").select(
        "run_id", "job", "qid", "level", "sample_idx", "round", "answer_chars", "answer_sentences",
        "feedback_chars", "answer_ok", "feedback_ok")


# ---------------------------------------------------------------- DuckDB statements
LENGTH_LIMITS_SQL = f"""WITH {REQUESTS_CTE},
sized AS (
  SELECT * EXCLUDE (answer_ok, feedback_ok),
         length(answer_text)::INT AS a, length(feedback_text)::INT AS f,
         (len(regexp_extract_all(answer_text || ' ', '[.?!]+{WHITESPACE_CLASS}'))
          + (right(answer_text, 1) NOT IN ('.', '?', '!'))::INT)::INT AS s
  FROM slots_ok),
checked AS (
  SELECT *, CASE WHEN job = 'v2' THEN a <= 400 AND s <= 3
                 WHEN job = 'v3' AND level IN (1, 2) THEN s <= level + 1
                 WHEN job = 'v3' AND level IN (3, 4) THEN s BETWEEN 3 AND level + 1
                 ELSE true END AS answer_ok,
         f <= CASE job WHEN 'v3' THEN 480 ELSE 500 END AS feedback_ok
  FROM sized)
SELECT run_id, job, qid, level, sample_idx, round, a, s, f, answer_ok, feedback_ok
FROM checked WHERE NOT (answer_ok AND feedback_ok)"""
