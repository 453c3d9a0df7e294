"""Reports over the model call log of the generation jobs.

The call log (``generation_calls``) is the largest table.  Reports that count
calls first drop repeated deliveries (``call_id`` copies); reports about
requests and slots go through ``operators.calllog``.  All aggregations are
hash aggregations with map-side partial aggregation, so a question that holds
a large share of the log does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanprep.functions.policies import target_rows
from hanprep.functions.text import WHITESPACE, preview, strip_text
from hanprep.operators.calllog import (
    REQUEST_KEY, distinct_calls, failure_status, request_outcomes as resolve_requests,
    slot_outcomes, slot_success, without_texts,
)
from hanprep.operators.minhash import similar_pairs
from hanprep.session import scratch_path
from hanprep.sources.tables import GENERATION_CALLS, QUESTION_BANK, read_table

PREVIEW_CHARS = 30
# Seconds a job waits before retry k+1 after a rate limit on attempt k (k = 1, 2).
BACKOFF_SECONDS = {"v1": (4.0, 6.0), "v2": (2.0, 4.0), "v3": (2.0, 4.0)}


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, GENERATION_CALLS)


def _micros_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


# ---------------------------------------------------------------- requests


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged request with its final status, attempt count and text."""
    return (resolve_requests(_calls(spark, base_dir))
            .select(*REQUEST_KEY, F.col("attempts").cast("int"), "status", "ok", "text"))


def stripped_replies(calls: DataFrame) -> DataFrame:
    return (distinct_calls(calls, "reply")
            .select("call_id", strip_text("reply").alias("text")))


def strip_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct call's reply with surrounding Unicode white space removed."""
    return stripped_replies(_calls(spark, base_dir))


def status_summary(calls: DataFrame) -> DataFrame:
    # a call (with all its copies) lies in one group, so distinct ids per group
    # count each call once; this stays a hash aggregation
    counts = (calls.groupBy("job", "stage", "status")
              .agg(F.countDistinct("call_id").alias("calls")))
    total = F.sum("calls").over(Window.partitionBy("job", "stage"))
    return counts.withColumn("share", F.col("calls") / total)


def call_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per job, stage and status, with the share within job and stage."""
    return status_summary(_calls(spark, base_dir))


def late_calls(calls: DataFrame, threshold_s: int = 3600) -> DataFrame:
    delay = _micros_between("requested_at", "logged_at")
    late = calls.filter(delay > F.lit(threshold_s * 1_000_000))
    return (distinct_calls(late, "run_id", "requested_at", "logged_at")
            .select("call_id", "run_id", "requested_at", "logged_at",
                    F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_s")))


def late_call_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls logged more than an hour after they were requested."""
    return late_calls(_calls(spark, base_dir))


def timeline(calls: DataFrame) -> DataFrame:
    # copies do not move a minimum or maximum; calls are counted by distinct id
    per_run = (calls.groupBy("run_id", "job")
               .agg(F.min("requested_at").alias("started"),
                    F.max("requested_at").alias("ended"),
                    F.countDistinct("call_id").alias("calls")))
    duration = F.floor(_micros_between("started", "ended") / F.lit(1_000_000)).cast("long")
    return (per_run.withColumn("duration_s", duration)
            .withColumn("calls_per_min",
                        F.col("calls") / F.greatest(F.col("duration_s"), F.lit(1)) * 60.0)
            .select("run_id", "job", "started", "ended", "duration_s", "calls", "calls_per_min"))


def run_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last request, duration and calls per minute of every run."""
    return timeline(_calls(spark, base_dir))


def latency_summary(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    timed = distinct_calls(calls.filter(F.col("latency_ms").isNotNull()),
                           "job", "stage", "latency_ms")
    q = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (timed.groupBy("job", "stage")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("job", "stage", "calls",
                    F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p95_ms")))


def latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile latency per job and stage."""
    return latency_summary(_calls(spark, base_dir))


def backoff_audit(calls: DataFrame) -> DataFrame:
    """Pair each retry with the attempt before it and check the wait."""
    unique = distinct_calls(calls, *REQUEST_KEY, "job", "attempt", "requested_at")
    w = Window.partitionBy(*REQUEST_KEY).orderBy("attempt")
    paired = (unique
              .withColumn("prev_attempt", F.lag("attempt").over(w))
              .withColumn("prev_requested_at", F.lag("requested_at").over(w))
              .filter((F.col("attempt") > 1) & (F.col("prev_attempt") == F.col("attempt") - 1)))
    required = F.lit(None).cast("double")
    for job, waits in BACKOFF_SECONDS.items():
        for after_attempt, wait in enumerate(waits, start=1):
            required = F.when((F.col("job") == job) & (F.col("prev_attempt") == after_attempt),
                              F.lit(wait)).otherwise(required)
    gap = _micros_between("prev_requested_at", "requested_at") / F.lit(1_000_000.0)
    return (paired.select("call_id", "attempt", gap.alias("gap_s"), required.alias("required_s"))
            .withColumn("too_soon", F.col("gap_s") < F.col("required_s")))


def retry_backoff_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retries that came sooner than the job's backoff after a rate limit."""
    return backoff_audit(_calls(spark, base_dir))


def daily_volume(calls: DataFrame) -> DataFrame:
    """Per request day and job: calls, retries, rate limits, other failures,
    reply characters and mean latency (each call once)."""
    unique = distinct_calls(calls.withColumn("reply_chars", F.length("reply")), "job",
                            "requested_at", "attempt", "status", "reply_chars", "latency_ms")
    return (unique.groupBy(F.to_date("requested_at").alias("day"), "job")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
                 F.count(F.when(F.col("status") == "rate_limited", 1)).alias("rate_limited"),
                 F.count(F.when(~F.col("status").isin("ok", "rate_limited"), 1)).alias("failed"),
                 F.coalesce(F.sum("reply_chars"), F.lit(0)).alias("reply_chars"),
                 F.avg("latency_ms").alias("avg_latency_ms")))


def daily_generation_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, retries, failures and reply volume per day and job."""
    return daily_volume(_calls(spark, base_dir))


# ---------------------------------------------------------------- runs and slots


def run_sizes(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("run_id", "job")
            .agg(F.countDistinct("qid").alias("n_questions"))
            .withColumn("target", target_rows("job", "n_questions")))


def plan_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's target row count under its job's policy."""
    return run_sizes(_calls(spark, base_dir)).select("run_id", "job", "n_questions", "target")


def produced_pairs(calls: DataFrame) -> DataFrame:
    """Per run, the distinct (question, level, sample) positions that succeeded."""
    done = slot_success(calls).filter("ok")
    return (done.groupBy("run_id", "qid", "level", "sample_idx").agg(F.lit(1).alias("_one"))
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("produced")))


def report(calls: DataFrame) -> DataFrame:
    sizes = run_sizes(calls)
    produced = produced_pairs(calls)
    n_calls = calls.groupBy("run_id").agg(F.countDistinct("call_id").alias("calls"))
    joined = (sizes.join(produced, "run_id", "left").join(n_calls, "run_id", "left")
              .withColumn("produced", F.least(F.coalesce("produced", F.lit(0)), F.col("target"))))
    return joined.select(
        "run_id", "job", "target", "produced",
        F.greatest(F.col("target") - F.col("produced"), F.lit(0)).alias("shortfall"),
        F.coalesce("calls", F.lit(0)).alias("calls"))


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Produced pairs, target and shortfall of every run."""
    return report(_calls(spark, base_dir))


def success_rates(calls: DataFrame) -> DataFrame:
    return (slot_success(calls)
            .groupBy("qid")
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.count(F.when(F.col("ok"), 1)).alias("succeeded"))
            .withColumn("rate", F.col("succeeded") / F.col("slots")))


def question_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per question, slots attempted over all runs and how many succeeded."""
    return success_rates(_calls(spark, base_dir))


def round_histogram(calls: DataFrame) -> DataFrame:
    slots = slot_success(calls.filter(F.col("job") == "v1"))
    firsts = (slots.groupBy("run_id", "qid", "sample_idx")
              .agg(F.min(F.when(F.col("ok"), F.col("round"))).alias("round")))
    return (firsts.withColumn("round", F.coalesce("round", F.lit(-1)))
            .groupBy("run_id", "round").agg(F.count(F.lit(1)).alias("slots")))


def v1_round_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-sample slots per run by the round that completed them (-1: never)."""
    return round_histogram(_calls(spark, base_dir))


def lengths_by_level(calls: DataFrame) -> DataFrame:
    done = slot_outcomes(calls.filter(F.col("job") == "v3")).filter("ok")
    return (done.groupBy("level")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.length("answer_text")).alias("avg_answer_chars"),
                 F.avg(F.length("feedback_text")).alias("avg_feedback_chars")))


def answer_length_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and mean answer/feedback length per quality level of level-graded runs."""
    return lengths_by_level(_calls(spark, base_dir))


def _questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUESTION_BANK).select("qid", "question")


def failed_requests(calls: DataFrame, questions: DataFrame) -> DataFrame:
    failed = resolve_requests(without_texts(calls)).filter(~F.col("ok"))
    return (failed.join(questions, "qid", "left")
            .select(*REQUEST_KEY, failure_status("status", "ok").alias("status"),
                    preview("question", PREVIEW_CHARS).alias("preview")))


def failure_previews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed requests with the first 30 characters of their question."""
    return failed_requests(_calls(spark, base_dir), _questions(spark, base_dir))


def failure_top(calls: DataFrame, questions: DataFrame, top: int = 20) -> DataFrame:
    per_question = (resolve_requests(without_texts(calls))
                    .groupBy("qid")
                    .agg(F.count(F.when(~F.col("ok"), 1)).alias("failures")))
    # a top-k report: Spark keeps the k best rows per partition before merging
    best = per_question.orderBy(F.col("failures").desc(), F.col("qid").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("qid").asc())))
    return (ranked.join(questions, "qid", "left")
            .select(F.col("rank").cast("int"), "qid", "failures",
                    preview("question", PREVIEW_CHARS).alias("preview")))


def question_failure_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty questions with the most failed requests."""
    return failure_top(_calls(spark, base_dir), _questions(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables registered as views under their own names;
# the tests compare each job with its statement.

# The Unicode white-space set as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

REQUESTS_CTE = f"""
calls AS (SELECT DISTINCT * FROM generation_calls),
req0 AS (
  SELECT run_id, qid, level, sample_idx, round, stage, any_value(job) AS job,
         count(DISTINCT call_id) AS attempts,
         arg_max(status, attempt) AS status, arg_max(reply, attempt) AS reply
  FROM calls GROUP BY run_id, qid, level, sample_idx, round, stage),
req AS (
  SELECT *, coalesce(status = 'ok' AND trim(reply, {WHITESPACE_SQL}) <> '', false) AS ok,
         CASE WHEN status = 'ok' AND trim(reply, {WHITESPACE_SQL}) <> ''
              THEN trim(reply, {WHITESPACE_SQL}) ELSE '' END AS text
  FROM req0),
slots AS (
  SELECT run_id, any_value(job) AS job, qid, level, sample_idx, round,
         coalesce(bool_or(stage = 'answer' AND ok), false) AS answer_ok,
         coalesce(bool_or(stage = 'feedback' AND ok), false) AS feedback_ok,
         max(CASE WHEN stage = 'answer' THEN text END) AS answer_text,
         max(CASE WHEN stage = 'feedback' THEN text END) AS feedback_text
  FROM req GROUP BY run_id, qid, level, sample_idx, round),
slots_ok AS (SELECT * FROM slots WHERE answer_ok AND feedback_ok)
"""

REQUEST_OUTCOMES_SQL = f"""WITH {REQUESTS_CTE}
SELECT run_id, qid, level, sample_idx, round, stage, attempts::INT AS attempts, status, ok, text
FROM req"""

STRIPPED_REPLIES_SQL = f"""
SELECT DISTINCT call_id, trim(reply, {WHITESPACE_SQL}) AS text FROM generation_calls"""

STATUS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT call_id, job, stage, status FROM generation_calls),
g AS (SELECT job, stage, status, count(*) AS calls FROM c GROUP BY ALL)
SELECT *, calls / sum(calls) OVER (PARTITION BY job, stage) AS share FROM g"""

LATE_CALLS_SQL = """
SELECT DISTINCT call_id, run_id, requested_at, logged_at,
       floor(epoch_us(logged_at - requested_at) / 1000000)::BIGINT AS delay_s
FROM generation_calls WHERE epoch_us(logged_at - requested_at) > 3600000000"""

RUN_TIMELINE_SQL = """
WITH c AS (SELECT DISTINCT call_id, run_id, job, requested_at FROM generation_calls),
g AS (SELECT run_id, job, min(requested_at) AS started, max(requested_at) AS ended,
             count(*) AS calls FROM c GROUP BY ALL)
SELECT run_id, job, started, ended,
       floor(epoch_us(ended - started) / 1000000)::BIGINT AS duration_s, calls,
       calls / greatest(floor(epoch_us(ended - started) / 1000000), 1) * 60 AS calls_per_min
FROM g"""

PLAN_TARGET_SQL = """
WITH n AS (SELECT run_id, job, count(DISTINCT qid) AS n_questions FROM generation_calls GROUP BY ALL)
SELECT run_id, job, n_questions,
       CASE job WHEN 'v1' THEN 5 * n_questions
                WHEN 'v2' THEN least(1000, 5 * n_questions)
                WHEN 'v3' THEN CASE WHEN n_questions < 1096 THEN 4 * n_questions ELSE 1096 END
       END::BIGINT AS target
FROM n"""

RUN_REPORT_SQL = f"""WITH {REQUESTS_CTE},
t AS ({PLAN_TARGET_SQL}),
p AS (SELECT run_id, count(*) AS produced
      FROM (SELECT DISTINCT run_id, qid, level, sample_idx FROM slots_ok) GROUP BY run_id),
c AS (SELECT run_id, count(DISTINCT call_id) AS calls FROM generation_calls GROUP BY run_id)
SELECT t.run_id, t.job, t.target, least(coalesce(p.produced, 0), t.target)::BIGINT AS produced,
       greatest(t.target - least(coalesce(p.produced, 0), t.target), 0)::BIGINT AS shortfall,
       coalesce(c.calls, 0)::BIGINT AS calls
FROM t LEFT JOIN p USING (run_id) LEFT JOIN c USING (run_id)"""

SUCCESS_RATES_SQL = f"""WITH {REQUESTS_CTE}
SELECT qid, count(*) AS slots, count(*) FILTER (WHERE answer_ok AND feedback_ok) AS succeeded,
       count(*) FILTER (WHERE answer_ok AND feedback_ok) / count(*) AS rate
FROM slots GROUP BY qid"""

ROUND_HISTOGRAM_SQL = f"""WITH {REQUESTS_CTE},
f AS (SELECT run_id, qid, sample_idx,
             coalesce(min(round) FILTER (WHERE answer_ok AND feedback_ok), -1) AS round
      FROM slots WHERE job = 'v1' GROUP BY ALL)
SELECT run_id, round, count(*) AS slots FROM f GROUP BY ALL"""

LENGTHS_BY_LEVEL_SQL = f"""WITH {REQUESTS_CTE}
SELECT level, count(*) AS pairs, avg(length(answer_text)) AS avg_answer_chars,
       avg(length(feedback_text)) AS avg_feedback_chars
FROM slots_ok WHERE job = 'v3' GROUP BY level"""

FAILED_REQUESTS_SQL = f"""WITH {REQUESTS_CTE}
SELECT r.run_id, r.qid, r.level, r.sample_idx, r.round, r.stage,
       CASE WHEN r.status = 'ok' THEN 'empty' ELSE r.status END AS status,
       left(q.question, 30) AS preview
FROM req r LEFT JOIN question_bank q USING (qid) WHERE NOT r.ok"""

FAILURE_TOP_SQL = f"""WITH {REQUESTS_CTE},
f AS (SELECT qid, count(*) FILTER (WHERE NOT ok) AS failures FROM req GROUP BY qid),
r AS (SELECT row_number() OVER (ORDER BY failures DESC, qid) AS rank, qid, failures FROM f)
SELECT rank::INT AS rank, qid, failures, left(q.question, 30) AS preview
FROM r LEFT JOIN question_bank q USING (qid) WHERE rank <= 20"""

BACKOFF_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT call_id, run_id, job, qid, level, sample_idx, round, stage, attempt,
                  requested_at FROM generation_calls)
SELECT b.call_id, b.attempt, epoch_us(b.requested_at - a.requested_at) / 1e6 AS gap_s,
       CASE WHEN b.job = 'v1' THEN (CASE a.attempt WHEN 1 THEN 4.0 WHEN 2 THEN 6.0 END)
            ELSE (CASE a.attempt WHEN 1 THEN 2.0 WHEN 2 THEN 4.0 END) END AS required_s,
       epoch_us(b.requested_at - a.requested_at) / 1e6 <
       CASE WHEN b.job = 'v1' THEN (CASE a.attempt WHEN 1 THEN 4.0 WHEN 2 THEN 6.0 END)
            ELSE (CASE a.attempt WHEN 1 THEN 2.0 WHEN 2 THEN 4.0 END) END AS too_soon
FROM c b JOIN c a
  ON a.run_id = b.run_id AND a.qid = b.qid AND a.level IS NOT DISTINCT FROM b.level
 AND a.sample_idx = b.sample_idx AND a.round = b.round AND a.stage = b.stage
 AND a.attempt = b.attempt - 1"""


# ---------------------------------------------------------------- compaction

CALL_COLUMNS = ["call_id", "run_id", "job", "qid", "level", "sample_idx", "round", "stage",
                "attempt", "requested_at", "logged_at", "status", "reply", "temperature",
                "max_tokens", "latency_ms"]


def compact_calls(calls: DataFrame, path: str) -> None:
    """Write the log once per ``call_id``, partitioned by request day.

    Rebalancing by day gives each day as many tasks, and so files, as its size
    asks for.
    Dynamic partition overwrite makes a re-run replace exactly the days it
    writes.
    """
    unique = (calls.select(*CALL_COLUMNS)
              .withColumn("day", F.to_date("requested_at"))
              .dropDuplicates(["day", "call_id"])
              .hint("rebalance", "day"))
    (unique.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def call_log_compaction(spark: SparkSession, base_dir: str, output: str | None = None
                        ) -> DataFrame:
    """The call log without repeated deliveries, written by day to ``output``
    (default: a new folder in the shared checkpoint folder) and read back."""
    path = output or scratch_path(spark, "call-log")
    compact_calls(_calls(spark, base_dir), path)
    return spark.read.parquet(path).select(*CALL_COLUMNS, "day")


# ---------------------------------------------------------------- near duplicates

def near_duplicates(calls: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct successful answers to one question with token Jaccard
    at or above ``threshold``; see ``operators.minhash.similar_pairs``."""
    texts = (resolve_requests(calls)
             .filter((F.col("stage") == "answer") & F.col("ok"))
             .select("qid", "text").distinct())
    return similar_pairs(texts, "qid", "text", threshold)


def near_duplicate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-identical successful answers to the same question."""
    return near_duplicates(_calls(spark, base_dir))

HOURLY_CALLS_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, status, count(*) AS calls
FROM (SELECT DISTINCT call_id, requested_at, status FROM generation_calls) GROUP BY ALL"""

COMPACTION_SQL = """
SELECT DISTINCT *, CAST(requested_at AS DATE) AS day FROM generation_calls"""

DAILY_VOLUME_SQL = """
WITH c AS (SELECT DISTINCT call_id, job, requested_at, attempt, status, reply, latency_ms
           FROM generation_calls)
SELECT CAST(requested_at AS DATE) AS day, job, count(*) AS calls,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
       count(*) FILTER (WHERE status NOT IN ('ok', 'rate_limited')) AS failed,
       coalesce(sum(length(reply)), 0) AS reply_chars, avg(latency_ms) AS avg_latency_ms
FROM c GROUP BY ALL"""
