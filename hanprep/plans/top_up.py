"""Complete the level-graded dataset from the pairs that the call log already holds.

A question and level that any earlier run answered keeps the latest such pair.
The model is asked only for the rest, and its results are stored, so that a
later run, or one restarted after a stop, asks for none of them again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.text import strip_text
from hanprep.operators.calllog import SLOT_KEY, slot_success
from hanprep.operators.generation import GenerationSettings, HashBackend
from hanprep.operators.ordering import batch_number, number_rows
from hanprep.plans.datasets import BATCH_ROWS, LEVELLED_KEYS
from hanprep.plans.generation_log import REQUESTS_CTE, WHITESPACE_SQL
from hanprep.plans.questions import (
    LEVELLED_PROMPTS, LEVELLED_STUB_SQL, SHORT_PROMPTS, PromptSet, split_questions,
)
from hanprep.plans.runs import LEVELLED_SETTINGS, ResultStore, complete, levelled_slots, run_waves
from hanprep.session import materialize, scratch_path
from hanprep.sources.editions import publish_json_files, read_published_files
from hanprep.sources.tables import GENERATION_CALLS, QUESTION_BANK, read_table

log = logging.getLogger(__name__)
PAIR = ["qid", "level"]


def logged_pairs(calls: DataFrame) -> DataFrame:
    """The latest successful level-graded pair of each question and level in the log.

    The slot is chosen by numbers alone; replies are read for chosen slots only.
    """
    calls = calls.filter("job = 'v3'")
    good = slot_success(calls).filter("ok").select(*SLOT_KEY)
    replied = calls.filter("status = 'ok'")
    chosen = (replied.filter("stage = 'feedback'").select(*SLOT_KEY, "requested_at", "call_id")
              .join(good, SLOT_KEY).groupBy(*PAIR)
              .agg(F.max_by(F.struct("run_id", "sample_idx", "round"),
                            F.struct("requested_at", "call_id")).alias("slot"))
              .select(*PAIR, "slot.*"))
    texts = [F.max(F.when(F.col("stage") == stage, strip_text("reply"))).alias(stage)
             for stage in ("answer", "feedback")]
    return replied.select(*SLOT_KEY, "stage", "reply").join(chosen, SLOT_KEY).groupBy(*PAIR).agg(*texts)


def kept_pairs(bank: DataFrame, calls: DataFrame) -> DataFrame:
    """The logged pairs of questions with text, with their questions."""
    return (levelled_slots(split_questions(bank)[0]).select(*PAIR, "question")
            .join(logged_pairs(calls), PAIR))


def top_up(bank: DataFrame, calls: DataFrame, backend, store_path: str,
           prompts: PromptSet = LEVELLED_PROMPTS,
           settings: GenerationSettings | None = LEVELLED_SETTINGS) -> DataFrame:
    """A pair for every question with text and level 1-4, from the log or else from ``backend``.

    Columns: ``qid``, ``level``, ``question``, ``answer``, ``feedback`` and
    ``source`` ('log' or 'new').  Slots whose answer or feedback fails have no row.
    New results are stored under ``store_path``.
    """
    known = materialize(kept_pairs(bank, calls))
    open_slots = materialize(levelled_slots(split_questions(bank)[0]).join(known, PAIR, "left_anti"))
    results = run_waves(open_slots, backend, ResultStore(bank.sparkSession, store_path), None,
                        prompts.level_answer, prompts, settings)
    # The log may have come to hold pairs that an earlier run had to make.
    made = complete(results).join(open_slots.select(*PAIR), PAIR, "left_semi")
    columns = [*PAIR, "question", "answer", "feedback"]
    pairs = materialize(known.select(*columns, F.lit("log").alias("source"))
                        .unionByName(made.select(*columns, F.lit("new").alias("source"))))
    kept, new = (pairs.filter(F.col("source") == source).count() for source in ("log", "new"))
    log.info("%d pairs kept, %d made, %d still missing", kept, new, open_slots.count() - new)
    return pairs


def write_pair_batches(pairs: DataFrame, path: str) -> None:
    """Publish pairs by question and level in files ``feedback_data_batch_{n}.json`` of 200."""
    numbered = number_rows(pairs, [], PAIR).withColumn("batch_no", batch_number("seq", BATCH_ROWS))
    publish_json_files(numbered, path, F.format_string("feedback_data_batch_%d.json", "batch_no"),
                       ["seq"], LEVELLED_KEYS)


def read_pair_batches(spark: SparkSession, path: str) -> DataFrame:
    """The published pairs, with the number of their file and their line in it."""
    record = "struct<" + ",".join(f"`{key}`:{'int' if column == 'level' else 'string'}"
                                  for column, key in LEVELLED_KEYS.items()) + ">"
    return (read_published_files(spark, path)
            .select(F.regexp_extract("file", r"_(\d+)\.json$", 1).cast("int").alias("batch_no"),
                    F.posexplode(F.from_json("content", f"array<{record}>")).alias("line_no", "record"))
            .select("batch_no", (F.col("line_no") + 1).cast("int").alias("line_no"),
                    *[F.col("record")[key].alias(column) for column, key in LEVELLED_KEYS.items()]))


def levelled_top_up(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Logged pairs for every question and level, completed with the test backend.

    Results and batch files are written under ``output`` (default: a new
    folder in the shared checkpoint folder).
    """
    root = output or scratch_path(spark, "top-up")
    pairs = top_up(read_table(spark, base_dir, QUESTION_BANK), read_table(spark, base_dir, GENERATION_CALLS),
                   HashBackend(), f"{root}/results", SHORT_PROMPTS)
    write_pair_batches(pairs, f"{root}/files")
    return pairs


# ---------------------------------------------------------------- DuckDB statements
TOP_UP_SQL = f"""WITH {REQUESTS_CTE},
asked AS (SELECT * FROM question_bank WHERE trim(question, {WHITESPACE_SQL}) <> ''),
given AS (SELECT run_id, qid, level, sample_idx, round, requested_at, call_id
          FROM generation_calls WHERE job = 'v3' AND stage = 'feedback' AND status = 'ok'),
logged AS (SELECT qid, level, arg_max(answer_text, (requested_at, call_id)) AS answer,
                  arg_max(feedback_text, (requested_at, call_id)) AS feedback
           FROM slots_ok JOIN given USING (run_id, qid, level, sample_idx, round)
           WHERE job = 'v3' GROUP BY qid, level),
stub AS ({LEVELLED_STUB_SQL})
SELECT qid, level, question, answer, feedback, 'log' AS source FROM asked JOIN logged USING (qid)
UNION ALL
SELECT s.*, 'new' FROM stub s JOIN asked USING (qid)
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.qid = s.qid AND l.level = s.level)"""
