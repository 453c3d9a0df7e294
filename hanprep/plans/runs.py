"""Generation runs from a question bank to a dataset, with caps and restarts.

A run asks a backend for answers and feedback in waves of Spark jobs:

* The slots are ordered (question, then level or sample).  While fewer pairs
  than the cap exist, the next ``cap - produced`` unattempted slots are sent.
  Each slot yields at most one pair, so a wave never overshoots, and exactly
  the slots a sequential loop would have tried are tried.
* Every wave's answers are written to a result store before feedback is asked
  for, and its feedback before the next wave starts, successes and failures
  alike.  A run restarted with the same store sends no stored request again,
  and its final rows equal those of an uninterrupted run.
"""

from __future__ import annotations

import functools
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hanprep.operators.generation import (
    GenerationSettings, HashBackend, RetryPolicy, generate,
)
from hanprep.operators.ordering import batch_number, number_rows
from hanprep.plans.datasets import BATCH_ROWS, INSTRUCTION, write_feedback_batches
from hanprep.plans.questions import (
    INSTRUCTION_PROMPTS, LEVELLED_PROMPTS, LEVELLED_STUB_SQL, SAMPLES_PER_QUESTION, SHORT_PROMPTS,
    SINGLE_PAIR_PROMPTS, PromptSet, add_feedback, answer_prompt, checked_temperature, expand,
    split_questions,
)
from hanprep.session import scratch_path
from hanprep.sources.files import finished_folders, write_json_array
from hanprep.sources.tables import QUESTION_BANK, read_table

log = logging.getLogger(__name__)
RESULT_SCHEMA = StructType([
    StructField("qid", LongType()), StructField("level", IntegerType()),
    StructField("sample_idx", IntegerType()), StructField("question", StringType()),
    StructField("answer", StringType()), StructField("answer_status", StringType()),
    StructField("feedback", StringType()), StructField("feedback_status", StringType()),
    StructField("calls", IntegerType()),
])
SLOT_KEY = ["qid", "level", "sample_idx"]
# A stopped run loses at most the answers or the feedback of one wave.
WAVE_SLOTS = 100_000
INSTRUCTION_ROUNDS = 20

# What a hosted model is sent by each kind of run.  The levelled run's answers
# have the temperature of their level, and its feedback the one given here.
INSTRUCTION_SETTINGS = GenerationSettings(RetryPolicy(3, (4, 6, 8)), max_tokens=500, temperature=0.7)
SINGLE_PAIR_SETTINGS = GenerationSettings(RetryPolicy(3, (2, 4, 8)), max_tokens=500, temperature=0.7)
LEVELLED_SETTINGS = GenerationSettings(RetryPolicy(3, (2, 4, 8)), max_tokens=550, temperature=0.5)


class ResultStore:
    """Model results of one run, stored as they are made.

    A wave is a Parquet folder ``wave=<id>`` under ``path``, and its answers
    alone are one named ``answers=<id>``.  A folder is written completely
    before it becomes visible (the folder commit of the Parquet writer), and
    reading returns every completed one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def results(self, kind: str = "wave") -> DataFrame:
        waves = finished_folders(self.path, f"{kind}=")
        if not waves:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(
            *(f"{self.path}/{w}" for w in waves))

    def add(self, wave: DataFrame, kind: str = "wave") -> None:
        wave.select(*RESULT_SCHEMA.fieldNames()).write.parquet(
            f"{self.path}/{kind}={uuid.uuid4().hex}")


def complete(results: DataFrame) -> DataFrame:
    return results.filter((F.col("answer_status") == "ok") & (F.col("feedback_status") == "ok"))


def _match_slots(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Rows whose slot is (``left_semi``) or isn't (``left_anti``) among ``others``."""
    others = others.select(*(F.col(k).alias(f"_other_{k}") for k in SLOT_KEY))
    return rows.join(others, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in SLOT_KEY], how)


def run_waves(slots: DataFrame, backend, store: ResultStore, cap: int | None,
              answer_template: str | dict[int, str], prompts: PromptSet,
              settings: GenerationSettings | None = None, wave_slots: int = WAVE_SLOTS,
              attempt: int = 0) -> DataFrame:
    """Send slots in order until ``cap`` pairs exist, or all slots when None.

    ``slots`` has ``qid``, ``level``, ``sample_idx``, ``question`` and
    ``temperature``.  A run without a cap sends about ``wave_slots`` slots
    at a time.  Returns every stored result of the run.
    """
    def send(batch: DataFrame) -> None:
        asked = _match_slots(batch, store.results("answers"), "left_anti").withColumn(
            "prompt", answer_prompt(answer_template))
        no_feedback = {c: F.lit(None).cast("string") for c in ("feedback", "feedback_status")}
        store.add(generate(asked, "prompt", backend, sample_idx="sample_idx", attempt=attempt,
                           temperature="temperature", settings=settings, store=False,
                           output=("answer", "answer_status", "calls")).withColumns(no_feedback),
                  "answers")
        answers = _match_slots(store.results("answers"), batch, "left_semi")
        with_feedback = add_feedback(
            answers.filter("answer_status = 'ok'").drop(*no_feedback), backend, prompts, settings,
            attempt=attempt, sample_idx="sample_idx", store=False)
        store.add(with_feedback.withColumn("calls", F.col("calls") + F.col("feedback_calls"))
                  .select(*RESULT_SCHEMA.fieldNames())
                  .unionByName(answers.filter("answer_status != 'ok'")))

    def pending() -> DataFrame:
        return _match_slots(slots, store.results(), "left_anti")

    if cap is None:
        left = pending()
        waves = math.ceil(left.count() / wave_slots)
        for wave in range(waves):
            send(left.filter(F.pmod(F.xxhash64(*SLOT_KEY), F.lit(waves)) == wave))
        return store.results()
    while (want := cap - complete(store.results()).count()) > 0:
        # the next `want` slots: a bounded top-k
        batch = pending().orderBy("qid", "level", "sample_idx").limit(want)
        if batch.isEmpty():
            break
        send(batch)
    return store.results()


def levelled_slots(bank: DataFrame) -> DataFrame:
    return (expand(bank).withColumn("temperature", checked_temperature())
            .withColumn("sample_idx", F.lit(0)))


def numbered_pairs(results: DataFrame, cap: int | None, order: list[str]) -> DataFrame:
    done = complete(results)
    rows = number_rows(done, [], order, seq_col="seq")
    if cap is not None:
        rows = rows.filter(F.col("seq") <= cap)
    return rows


def levelled_run(bank: DataFrame, backend, store_path: str, cap: int | None = None,
                 prompts: PromptSet = LEVELLED_PROMPTS,
                 settings: GenerationSettings = LEVELLED_SETTINGS) -> DataFrame:
    """The level-graded dataset generated from ``bank``, at most ``cap`` rows.

    Columns: ``seq``, ``batch_no``, ``qid``, ``level``, ``question``,
    ``answer``, ``feedback``.  Results are stored under ``store_path``.
    """
    store = ResultStore(bank.sparkSession, store_path)
    results = run_waves(levelled_slots(bank), backend, store, cap, prompts.level_answer,
                        prompts, settings)
    rows = numbered_pairs(results, cap, ["qid", "level"])
    return rows.select(F.col("seq").cast("int"), batch_number("seq", BATCH_ROWS).alias("batch_no"),
                       "qid", "level", "question", "answer", "feedback")


def question_slots(bank: DataFrame, samples: int = 1) -> DataFrame:
    """``samples`` slots without a level for every question that has text."""
    return split_questions(bank)[0].select(
        "qid", F.lit(None).cast("int").alias("level"),
        F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample_idx"), "question",
        F.lit(None).cast("double").alias("temperature"))


def single_pair_run(bank: DataFrame, backend, store_path: str, cap: int | None = None,
                    prompts: PromptSet = SINGLE_PAIR_PROMPTS,
                    settings: GenerationSettings = SINGLE_PAIR_SETTINGS, output: str | None = None) -> DataFrame:
    """One answer/feedback pair per question with text, in question order.

    Questions whose answer or feedback fails are left out; ``cap`` bounds the
    rows.  ``calls`` counts the model calls of a pair.  With ``output`` the
    pairs are also written there as one JSON array.
    """
    slots = question_slots(bank)
    store = ResultStore(bank.sparkSession, store_path)
    results = run_waves(slots, backend, store, cap, prompts.answer, prompts, settings)
    rows = numbered_pairs(results, cap, ["qid"]).select(
        "seq", "qid", "question", "answer", "feedback", "calls")
    if output:
        write_json_array(rows, output, ["qid"],
                         {"question": "질문", "answer": "사용자 답변", "feedback": "피드백"}, indent=4)
    made = rows.count()
    log.info("%d pairs made, %d questions without one", made, slots.count() - made)
    return rows


def instruction_run(bank: DataFrame, backend, store_path: str, prompts: PromptSet = INSTRUCTION_PROMPTS,
                    settings: GenerationSettings = INSTRUCTION_SETTINGS, max_rounds: int = INSTRUCTION_ROUNDS,
                    output: str | None = None) -> DataFrame:
    """Instruction records of five samples per question with text.

    A slot whose answer or feedback fails is asked again, both parts, in the
    next round (``attempt`` for the backend), in ``max_rounds`` rounds at most.
    With ``output`` the records are also written there as one JSON array.
    """
    slots, rounds = question_slots(bank, SAMPLES_PER_QUESTION), []
    for r in range(max_rounds):
        store = ResultStore(bank.sparkSession, f"{store_path.rstrip('/')}/round={r}")
        results = run_waves(slots, backend, store, None, prompts.answer, prompts, settings, attempt=r)
        rounds.append(complete(results).withColumn("round", F.lit(r)))
        slots = (results.filter("NOT (answer_status = 'ok' AND feedback_status <=> 'ok')")
                 .select("qid", "level", "sample_idx", "question",
                         F.lit(None).cast("double").alias("temperature")))
        if slots.isEmpty():
            break
    else:
        log.warning("%d slots still unfilled after %d rounds", slots.count(), max_rounds)
    records = functools.reduce(DataFrame.unionByName, rounds).select(
        "qid", "sample_idx", "round", F.lit(INSTRUCTION).alias("instruction"),
        F.concat(F.lit("질문: "), F.col("question"), F.lit("\n답변: "), F.col("answer")).alias("input"),
        F.col("feedback").alias("output"))
    if output:
        write_json_array(records, output, ["qid", "sample_idx"],
                         {c: c for c in ("instruction", "input", "output")}, indent=2)
    return records


def levelled_generation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level-graded run over the whole question bank with the test backend,
    its results stored and its batch files written under the shared folder."""
    bank = read_table(spark, base_dir, QUESTION_BANK)
    root = scratch_path(spark, "levelled-run")
    rows = levelled_run(bank, HashBackend(), f"{root}/results", prompts=SHORT_PROMPTS)
    write_feedback_batches(rows.withColumn("run_id", F.lit(0).cast("long")), f"{root}/files")
    return rows


# ---------------------------------------------------------------- DuckDB statements
# With the test backend, the run keeps every pair.
LEVELLED_RUN_SQL = f"""WITH p AS ({LEVELLED_STUB_SQL}),
k AS (SELECT row_number() OVER (ORDER BY qid, level) AS seq, * FROM p)
SELECT seq::INT AS seq, ((seq - 1) // 200 + 1)::INT AS batch_no, qid, level, question,
       answer, feedback
FROM k"""
