"""Question-bank jobs: validation, normalisation, slots, prompts and generation.

Generation jobs here run a supplied backend over the question bank.  The
registered jobs use ``HashBackend`` and the short test prompts below, so their
output can be checked exactly; a production run passes a real backend and the
prompts of its kind of dataset (``INSTRUCTION_PROMPTS``, ``SINGLE_PAIR_PROMPTS``
or ``LEVELLED_PROMPTS``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.prompts import render_prompt
from hanprep.functions.text import WHITESPACE_CLASS, is_blank, normalize_question, question_key
from hanprep.operators.calllog import request_outcomes
from hanprep.operators.generation import GenerationSettings, HashBackend, drop_failed, generate
from hanprep.session import materialize, scratch_path
from hanprep.operators.ordering import number_rows
from hanprep.plans.generation_log import REQUESTS_CTE, WHITESPACE_SQL
from hanprep.sources.files import csv_header, read_csv_strings
from hanprep.sources.keyed import upsert
from hanprep.sources.tables import GENERATION_CALLS, QUESTION_BANK, read_table

# Answer quality levels: level, answer temperature.
LEVEL_TEMPERATURES = [(1, 0.3), (2, 0.5), (3, 0.7), (4, 0.9)]
SAMPLES_PER_QUESTION = 5
FILL_ROUNDS = 6


@dataclass(frozen=True)
class PromptSet:
    """Templates; ``level_answer`` may have one of its own for every level."""

    answer: str
    level_answer: str | dict[int, str]
    feedback: str


# Short prompts whose replies the test backend makes checkable.
SHORT_PROMPTS = PromptSet(
    answer="Q: {question}",
    level_answer="L{level} Q: {question}",
    feedback="Q: {question}\nA: {answer}",
)

# Prompts for a real model, by kind of dataset.  Learners' answers are meant to
# have faults, so that the feedback has something to say.
_LEVEL_PROMPTS = {
    1: "아래 면접 질문에 개념을 잘못 알고 있는 지원자처럼 두 문장 이내로 답하세요.\n질문: {question}",
    2: "아래 면접 질문에 중요한 내용을 빠뜨린 지원자처럼 세 문장 이내로 답하세요.\n질문: {question}",
    3: "아래 면접 질문에 대체로 맞지만 깊이는 부족한 답을 서너 문장으로 쓰세요.\n질문: {question}",
    4: "아래 면접 질문에 정확하고 빠짐없는 답을 세 문장에서 다섯 문장으로 쓰세요.\n질문: {question}",
}


def _feedback_prompt(length: str) -> str:
    return (f"지원자의 면접 답변을 읽고 좋은 점, 모자란 점, 덧붙일 내용을 한국어로 구체적이고 "
            f"상냥하게 알려 주세요.{length}\n질문: {{question}}\n답변: {{answer}}")


INSTRUCTION_PROMPTS = PromptSet(
    answer="아래 면접 질문에 지원자처럼 짧게 답하세요. 내용이 불완전해도 됩니다.\n질문: {question}",
    level_answer=_LEVEL_PROMPTS,
    feedback=_feedback_prompt(""),
)
SINGLE_PAIR_PROMPTS = PromptSet(
    answer=("아래 면접 질문에 지원자가 글로 적어 낸 듯한 답을 400자, 세 문장 이내로 쓰세요. "
            "틀린 내용이 있어도 됩니다.\n질문: {question}"),
    level_answer=_LEVEL_PROMPTS,
    feedback=_feedback_prompt(" 500자를 넘기지 마세요."),
)
LEVELLED_PROMPTS = PromptSet(
    answer=SINGLE_PAIR_PROMPTS.answer,
    level_answer=_LEVEL_PROMPTS,
    feedback=_feedback_prompt(" 480자를 넘기지 마세요."),
)


def answer_prompt(template: str | dict[int, str]) -> F.Column:
    """The prompt of each row's ``question``, by its ``level`` if templates differ."""
    if isinstance(template, str):
        return render_prompt(template, question="question", level="level")
    return F.coalesce(*(F.when(F.col("level") == level, render_prompt(t, question="question"))
                        for level, t in template.items()))


def _bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUESTION_BANK)


def with_question(bank: DataFrame) -> DataFrame:
    return bank.select("qid", "question").filter(F.col("question").isNotNull())


# ---------------------------------------------------------------- validation


def quarantine_reasons(bank: DataFrame) -> DataFrame:
    reason = (F.when(F.col("question").isNull(), F.lit("null"))
              .when(is_blank("question"), F.lit("blank")))
    return bank.withColumn("reason", reason)


def split_questions(bank: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with a reason)."""
    marked = quarantine_reasons(bank)
    return (marked.filter(F.col("reason").isNull()).drop("reason"),
            marked.filter(F.col("reason").isNotNull()))


def write_question_split(bank: DataFrame, passing_path: str, quarantine_path: str
                         ) -> DataFrame:
    """Write passing and quarantined rows to separate tables; returns the
    stored rows with their reason (null when passing)."""
    marked = materialize(quarantine_reasons(bank))
    marked.filter(F.col("reason").isNull()).drop("reason").write.parquet(passing_path)
    marked.filter(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    return marked


def question_quarantine(spark: SparkSession, base_dir: str, output: str | None = None
                        ) -> DataFrame:
    """Question lines that cannot be used, with the reason (null or blank).

    Passing and quarantined rows are written to separate tables under
    ``output`` (default: a new folder in the shared checkpoint folder).
    """
    root = output or scratch_path(spark, "question-split")
    marked = write_question_split(_bank(spark, base_dir), f"{root}/passing", f"{root}/quarantined")
    return marked.filter(F.col("reason").isNotNull()).select("qid", "reason")


def distinct_estimate(bank: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct normalised questions per category.

    HyperLogLog++ at ``rsd`` 0.01 uses 2^14 registers, a standard error of
    0.81%, so 95% of estimates fall within 1.6% of the exact count.
    """
    norm = normalize_question("question")
    kept = bank.select("category", norm.alias("norm")).filter(
        F.col("norm").isNotNull() & (F.col("norm") != ""))
    return kept.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("norm", rsd).alias("estimate"))


def distinct_questions_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct normalised questions per category (HyperLogLog++)."""
    return distinct_estimate(_bank(spark, base_dir))


def _keyed(bank: DataFrame) -> DataFrame:
    return (bank.withColumn("norm_key", question_key("question"))
            .filter(F.col("norm_key").isNotNull() & (F.col("norm_key") != "")))


def duplicates(bank: DataFrame) -> DataFrame:
    keyed = _keyed(bank).select("qid", "norm_key")
    groups = (keyed.groupBy("norm_key")
              .agg(F.min("qid").alias("first_qid"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    return keyed.join(groups, "norm_key").select("qid", "first_qid", "copies")


def duplicate_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions that repeat after normalisation, each pointing to its first line."""
    return duplicates(_bank(spark, base_dir))


def canonical_bank(bank: DataFrame) -> DataFrame:
    keyed = _keyed(bank)
    return keyed.groupBy("norm_key").agg(
        F.min("qid").alias("qid"),
        F.min_by("question", "qid").alias("question"),
        F.min_by("category", F.when(F.col("category").isNotNull(), F.col("qid")))
        .alias("category"),
        F.min("added_at").alias("first_added"))


def merge_bank(table: DataFrame | None, bank: DataFrame) -> DataFrame:
    """Upsert question files into the canonical bank; re-running changes nothing."""
    fresh = canonical_bank(bank)
    if table is None:
        return fresh
    both = table.select(*fresh.columns).unionByName(fresh)
    return both.groupBy("norm_key").agg(
        F.min("qid").alias("qid"),
        F.min_by("question", "qid").alias("question"),
        F.min_by("category", F.when(F.col("category").isNotNull(), F.col("qid")))
        .alias("category"),
        F.min("first_added").alias("first_added"))


def question_bank_merge(spark: SparkSession, base_dir: str, output: str | None = None
                        ) -> DataFrame:
    """The canonical question bank keyed by normalised text, after merging the
    stored questions into the table under ``output`` (default: a new folder in
    the shared checkpoint folder)."""
    path = output or scratch_path(spark, "question-bank")
    return upsert(spark, path, _bank(spark, base_dir), merge_bank, "norm_key")


# ---------------------------------------------------------------- slots and prompts


def level_rows() -> F.Column:
    """The level table as an array of (level, temperature) structs."""
    return F.array(*(F.struct(F.lit(lvl).alias("level"), F.lit(t).alias("temperature"))
                     for lvl, t in LEVEL_TEMPERATURES))


def expand(bank: DataFrame) -> DataFrame:
    """Every question with each answer level 1-4.

    The four levels are exploded from a literal array in the same stage as
    the scan, so the expansion needs no join and no shuffle.
    """
    return (with_question(bank).select("qid", "question", F.explode(level_rows()).alias("_l"))
            .select("qid", "_l.level", "_l.temperature", "question"))


def expand_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question crossed with answer levels 1 to 4 and their temperatures."""
    return expand(_bank(spark, base_dir))


def repeat(bank: DataFrame, n: int = SAMPLES_PER_QUESTION) -> DataFrame:
    """``n`` generation slots per question, sharing its prompt."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (with_question(bank)
            .select("qid", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("sample_idx"),
                    "question"))


def repeat_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five generation slots per question."""
    return repeat(_bank(spark, base_dir))


def level_prompts(bank: DataFrame, template: str | dict[int, str] = SHORT_PROMPTS.level_answer
                  ) -> DataFrame:
    prompts = expand(bank).withColumn("prompt", answer_prompt(template))
    return prompts.filter(F.col("prompt").isNotNull()).select("qid", "level", "prompt")


def render_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The level-answer prompt of every question and level."""
    return level_prompts(_bank(spark, base_dir))


def checked_temperature(level: str = "level") -> F.Column:
    temp = F.raise_error(F.concat(F.lit("unknown answer level "), F.col(level).cast("string")))
    for lvl, t in reversed(LEVEL_TEMPERATURES):
        temp = F.when(F.col(level) == lvl, F.lit(t)).otherwise(temp)
    return temp.cast("double")


# ---------------------------------------------------------------- generation


def answer_slots(bank: DataFrame, backend, prompts: PromptSet = SHORT_PROMPTS,
                 settings: GenerationSettings | None = None, n: int = SAMPLES_PER_QUESTION,
                 attempt: int = 0) -> DataFrame:
    slots = repeat(bank, n).withColumn(
        "prompt", render_prompt(prompts.answer, question="question"))
    return generate(slots, "prompt", backend, sample_idx="sample_idx", attempt=attempt,
                    settings=settings, output=("answer", "answer_status", "answer_calls"))


def generate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per question and sample 0-4, with the test backend."""
    done = answer_slots(_bank(spark, base_dir), HashBackend())
    return done.select("qid", "sample_idx", F.coalesce("answer", F.lit("")).alias("answer"),
                       (F.coalesce("answer", F.lit("")) != "").alias("ok"))


def one_answer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backend's completion for each question (sample 0), with the test backend."""
    rows = with_question(_bank(spark, base_dir)).withColumn(
        "prompt", render_prompt(SHORT_PROMPTS.answer, question="question"))
    done = generate(rows, "prompt", HashBackend())
    return done.select("qid", "text", "status", "calls")


def level_answers(bank: DataFrame, backend, prompts: PromptSet = SHORT_PROMPTS,
                  settings: GenerationSettings | None = None) -> DataFrame:
    slots = (expand(bank)
             .withColumn("temperature", checked_temperature())
             .withColumn("prompt", answer_prompt(prompts.level_answer)))
    return generate(slots, "prompt", backend, temperature="temperature", settings=settings,
                    output=("answer", "answer_status", "answer_calls"))


def generate_level_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One answer per question and level 1-4, with the test backend."""
    done = level_answers(_bank(spark, base_dir), HashBackend())
    return done.select("qid", "level", "temperature", "answer")


def add_feedback(answers: DataFrame, backend, prompts: PromptSet = SHORT_PROMPTS,
                 settings: GenerationSettings | None = None, attempt: int | str = 0,
                 sample_idx: int | str = 0, store: bool = True) -> DataFrame:
    """Feedback for rows with a non-empty ``answer``; other rows are not sent.

    ``store`` as for ``generate``."""
    answered = drop_failed(answers, "answer")
    staged = answered.withColumn("fb_prompt", render_prompt(
        prompts.feedback, question="question", answer="answer"))
    return generate(staged, "fb_prompt", backend, sample_idx=sample_idx, attempt=attempt,
                    settings=settings, output=("feedback", "feedback_status", "feedback_calls"),
                    store=store)


def levelled_pairs(bank: DataFrame, backend, prompts: PromptSet = SHORT_PROMPTS,
                   settings: GenerationSettings | None = None) -> DataFrame:
    answers = level_answers(bank, backend, prompts, settings)
    done = add_feedback(answers, backend, prompts, settings)
    return drop_failed(done, "feedback").select("qid", "level", "question", "answer", "feedback")


def levelled_pairs_stub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level-graded answer/feedback pairs of every question, failures dropped."""
    return levelled_pairs(_bank(spark, base_dir), HashBackend())


def fill(bank: DataFrame, backend, prompts: PromptSet = SHORT_PROMPTS,
         settings: GenerationSettings | None = None, n: int = SAMPLES_PER_QUESTION,
         max_rounds: int = FILL_ROUNDS) -> DataFrame:
    """Rounds of generation until every slot has a complete pair.

    Round ``r`` sends the still-open slots with attempt ``r``; a failed
    feedback discards that round's answer.  Each round's results are stored
    before the open slots are computed, so no call is repeated.  Slots still
    open after ``max_rounds`` are reported in the log and left out.
    """
    pending = materialize(repeat(bank, n))
    filled = None
    for r in range(max_rounds):
        asked = pending.withColumn("prompt", render_prompt(prompts.answer, question="question"))
        answers = generate(asked, "prompt", backend, sample_idx="sample_idx", attempt=r,
                           settings=settings, output=("answer", "answer_status", "answer_calls"))
        done = add_feedback(answers, backend, prompts, settings, attempt=r,
                            sample_idx="sample_idx")
        this_round = (done.filter(F.col("feedback") != "")
                      .select("qid", "sample_idx", F.lit(r).alias("round"), "answer", "feedback"))
        filled = this_round if filled is None else filled.unionByName(this_round)
        pending = materialize(pending.join(this_round.select("qid", "sample_idx"),
                                           ["qid", "sample_idx"], "left_anti"))
        if pending.isEmpty():
            break
    else:
        logging.getLogger(__name__).warning(
            "%d slots still unfilled after %d rounds", pending.count(), max_rounds)
    return filled


def fill_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five complete pairs per question within six rounds, with the test backend."""
    return fill(_bank(spark, base_dir), HashBackend())


def answer_feedback(calls: DataFrame, bank: DataFrame, backend,
                    prompts: PromptSet = SHORT_PROMPTS,
                    settings: GenerationSettings | None = None) -> DataFrame:
    """Feedback for every succeeding answer request of the call log."""
    answers = (request_outcomes(calls).filter((F.col("stage") == "answer") & F.col("ok"))
               .join(with_question(bank), "qid")
               .select("run_id", "qid", "level", "sample_idx", "round", "question",
                       F.col("text").alias("answer")))
    done = add_feedback(answers, backend, prompts, settings)
    return done.select("run_id", "qid", "level", "sample_idx", "round",
                       F.coalesce("feedback", F.lit("")).alias("feedback"))


def generate_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback for each successful logged answer, with the test backend."""
    calls = read_table(spark, base_dir, GENERATION_CALLS)
    return answer_feedback(calls, _bank(spark, base_dir), HashBackend())


# ---------------------------------------------------------------- question files


def load_question_file(spark: SparkSession, path: str, column: str = "문제") -> DataFrame:
    """Read a question CSV by its ``column``, one row per data line in file order.

    The cell is kept exactly (white space, braces, ``%s`` and repeats); an
    empty cell, quoted or not, is null, as spreadsheet readers treat it.
    ``valid`` is false for null or blank questions.  A missing file or a
    header without ``column`` fails the job.
    """
    header = csv_header(spark, path)
    if column not in header:
        raise ValueError(f"question file {path} has no {column!r} column")
    rows = read_csv_strings(spark, path, header, with_position=True)
    numbered = number_rows(rows, [], ["_file", "_pos"], seq_col="line_no")
    cell = F.when(F.col(column) != "", F.col(column))
    return numbered.select(F.col("line_no").cast("long"), cell.alias("question"),
                           (cell.isNotNull() & ~F.coalesce(is_blank(cell), F.lit(False)))
                           .alias("valid"))


def invalid_question_count(loaded: DataFrame) -> int:
    """The number of unusable questions in a loaded file, logged as the load report."""
    invalid = loaded.filter(~F.col("valid")).count()
    logging.getLogger(__name__).info("question file: %d invalid questions", invalid)
    return invalid


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables registered as views under their own names.

_WS = WHITESPACE_SQL
_NORM = (f"regexp_replace(trim(nfc_normalize(question), {_WS}), '{WHITESPACE_CLASS}+', ' ', 'g')")
_KEY = f"translate({_NORM}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _stub(prompt_sql: str, sample_sql: str = "0", attempt_sql: str = "0") -> str:
    h = f"md5({prompt_sql} || '|' || {sample_sql} || '|' || {attempt_sql})"
    return f"(CASE WHEN left({h}, 1) IN ('0', '1') THEN '' ELSE 'gen:' || {h} END)"


QUARANTINE_SQL = f"""
SELECT qid, CASE WHEN question IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM question_bank WHERE question IS NULL OR trim(question, {_WS}) = ''"""

DUPLICATES_SQL = f"""
WITH k AS (SELECT qid, {_KEY} AS norm_key FROM question_bank WHERE question IS NOT NULL),
g AS (SELECT norm_key, min(qid) AS first_qid, count(*) AS copies FROM k
      WHERE norm_key <> '' GROUP BY norm_key HAVING count(*) > 1)
SELECT k.qid, g.first_qid, g.copies FROM k JOIN g USING (norm_key)"""

CANONICAL_BANK_SQL = f"""
WITH k AS (SELECT *, {_KEY} AS norm_key FROM question_bank WHERE question IS NOT NULL)
SELECT norm_key, min(qid) AS qid, arg_min(question, qid) AS question,
       arg_min(category, qid) FILTER (WHERE category IS NOT NULL) AS category,
       min(added_at) AS first_added
FROM k WHERE norm_key <> '' GROUP BY norm_key"""

EXPAND_LEVELS_SQL = """
SELECT qid, level, [0.3, 0.5, 0.7, 0.9][level] AS temperature, question
FROM question_bank CROSS JOIN (VALUES (1), (2), (3), (4)) l(level) WHERE question IS NOT NULL"""

REPEAT_SLOTS_SQL = """
SELECT qid, sample_idx::INT AS sample_idx, question
FROM question_bank CROSS JOIN range(5) r(sample_idx) WHERE question IS NOT NULL"""

RENDER_PROMPT_SQL = """
SELECT qid, level, 'L' || level || ' Q: ' || question AS prompt
FROM question_bank CROSS JOIN (VALUES (1), (2), (3), (4)) l(level) WHERE question IS NOT NULL"""

GENERATE_SQL = f"""
WITH g AS (SELECT qid, {_stub("'Q: ' || question")} AS text FROM question_bank
           WHERE question IS NOT NULL)
SELECT qid, text, CASE WHEN text <> '' THEN 'ok' ELSE 'empty' END AS status, 1 AS calls FROM g"""

GENERATE_ANSWERS_SQL = f"""
WITH g AS (SELECT qid, sample_idx::INT AS sample_idx,
                  {_stub("'Q: ' || question", "sample_idx")} AS answer
           FROM question_bank CROSS JOIN range(5) r(sample_idx) WHERE question IS NOT NULL)
SELECT qid, sample_idx, answer, answer <> '' AS ok FROM g"""

LEVEL_ANSWERS_SQL = f"""
SELECT qid, level, [0.3, 0.5, 0.7, 0.9][level] AS temperature,
       {_stub("'L' || level || ' Q: ' || question")} AS answer
FROM question_bank CROSS JOIN (VALUES (1), (2), (3), (4)) l(level) WHERE question IS NOT NULL"""

LEVELLED_STUB_SQL = f"""
WITH a AS (SELECT qid, level, question, {_stub("'L' || level || ' Q: ' || question")} AS answer
           FROM question_bank CROSS JOIN (VALUES (1), (2), (3), (4)) l(level)
           WHERE question IS NOT NULL),
f AS (SELECT *, {_stub("'Q: ' || question || chr(10) || 'A: ' || answer")} AS feedback
      FROM a WHERE answer <> '')
SELECT qid, level, question, answer, feedback FROM f WHERE feedback <> ''"""

FILL_QUOTA_SQL = f"""
WITH a AS (SELECT qid, s::INT AS sample_idx, r::INT AS round, question,
                  {_stub("'Q: ' || question", "s", "r")} AS answer
           FROM question_bank CROSS JOIN range(5) t(s) CROSS JOIN range(6) u(r)
           WHERE question IS NOT NULL),
f AS (SELECT *, {_stub("'Q: ' || question || chr(10) || 'A: ' || answer", "sample_idx", "round")}
             AS feedback FROM a WHERE answer <> ''),
ok AS (SELECT * FROM f WHERE feedback <> '')
SELECT qid, sample_idx, round, answer, feedback FROM ok
QUALIFY round = min(round) OVER (PARTITION BY qid, sample_idx)"""

GENERATE_FEEDBACK_SQL = f"""WITH {REQUESTS_CTE},
a AS (SELECT r.run_id, r.qid, r.level, r.sample_idx, r.round, q.question, r.text AS answer
      FROM req r JOIN question_bank q USING (qid)
      WHERE r.stage = 'answer' AND r.ok AND q.question IS NOT NULL)
SELECT run_id, qid, level, sample_idx, round,
       {_stub("'Q: ' || question || chr(10) || 'A: ' || answer")} AS feedback
FROM a"""
