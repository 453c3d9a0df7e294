"""Resolve the model call log into requests and generation slots.

The log has one row per call attempt.  A *request* is one prompt sent for one
stage (``answer`` or ``feedback``) of one slot; it is retried only after a rate
limit, so its outcome is that of its highest attempt.  A *slot* is one
(run, question, level, sample, round) position of a generation job; it
succeeds when both its answer and its feedback request succeed.

Rows delivered twice share a ``call_id`` and are identical, so the resolution
uses set-like aggregates (``collect_set``, ``max_by``) that a copy cannot
change.  Everything is one hash aggregation on the request or slot key, with a
map-side partial aggregate: a question that holds a large share of the log is
spread over many keys (run, level, sample, round), never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanprep.functions.text import strip_text

REQUEST_KEY = ["run_id", "qid", "level", "sample_idx", "round", "stage"]
SLOT_KEY = ["run_id", "qid", "level", "sample_idx", "round"]
STAGES = ("answer", "feedback")


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """One row per ``call_id`` with the given columns.

    Rows sharing a call id are identical copies of one delivery, so removing
    whole-row repeats of the projected columns keeps each call once.  Unlike
    dropping duplicates by id, this is a hash aggregation on the row, with no
    sort of the log.
    """
    if columns:
        calls = calls.select(*dict.fromkeys(["call_id", *columns]))
    return calls.distinct()


def _succeeded(status: Column, text: Column) -> Column:
    return (status == F.lit("ok")) & text.isNotNull() & (text != F.lit(""))


def without_texts(calls: DataFrame) -> DataFrame:
    """Shorten replies to ``x``, or to nothing when blank, for reports that only
    ask whether a request succeeded; texts then stay out of the shuffle."""
    return calls.withColumn("reply", F.when(strip_text("reply") != F.lit(""), F.lit("x"))
                            .when(F.col("reply").isNotNull(), F.lit("")))


def request_outcomes(calls: DataFrame) -> DataFrame:
    """One row per request: attempts, final status, success and stripped text.

    Columns: ``job`` plus the request key, ``attempts`` (distinct call ids),
    ``status`` (of the highest attempt), ``ok`` and ``text`` (stripped reply
    when ok, else '').
    """
    last = F.max_by(F.struct("status", "reply"), "attempt")
    grouped = (calls
               .groupBy("job", *REQUEST_KEY)
               .agg(F.size(F.collect_set("call_id")).alias("attempts"),
                    last.alias("last")))
    text = strip_text(F.col("last.reply"))
    return (grouped
            .withColumn("status", F.col("last.status"))
            .withColumn("ok", F.coalesce(_succeeded(F.col("status"), text), F.lit(False)))
            .withColumn("text", F.when(F.col("ok"), text).otherwise(F.lit("")))
            .drop("last"))


def slot_outcomes(calls: DataFrame) -> DataFrame:
    """One row per slot with both stages resolved in a single aggregation.

    Columns: ``job``, the slot key, and for each stage ``<stage>_status``,
    ``<stage>_ok``, ``<stage>_text`` (stripped, '' unless ok); ``ok`` is true
    when both stages succeeded.  A missing feedback request counts as failed.
    """
    aggs = []
    for stage in STAGES:
        in_stage = F.col("stage") == F.lit(stage)
        aggs.append(F.max_by(F.struct("status", "reply"),
                             F.when(in_stage, F.col("attempt"))).alias(f"{stage}_last"))
    grouped = calls.groupBy("job", *SLOT_KEY).agg(*aggs)
    for stage in STAGES:
        text = strip_text(F.col(f"{stage}_last.reply"))
        ok = F.coalesce(_succeeded(F.col(f"{stage}_last.status"), text), F.lit(False))
        grouped = (grouped
                   .withColumn(f"{stage}_status", F.col(f"{stage}_last.status"))
                   .withColumn(f"{stage}_ok", ok)
                   .withColumn(f"{stage}_text", F.when(ok, text).otherwise(F.lit(""))))
    return (grouped
            .withColumn("ok", F.col("answer_ok") & F.col("feedback_ok"))
            .drop(*(f"{stage}_last" for stage in STAGES)))


def slot_success(calls: DataFrame) -> DataFrame:
    """Per slot, whether each stage and the slot succeeded, without the texts.

    For reports that only count successes.  Each row is packed into one
    number, ``attempt * 4 + 2 * (status is ok) + (reply not blank)``; its
    maximum per stage belongs to the highest attempt, whose two flags then
    tell success.  Only fixed-width values are aggregated, so this stays a
    hash aggregation with map-side combining.
    """
    reply_ok = F.coalesce(strip_text("reply") != F.lit(""), F.lit(False))
    packed = (F.col("attempt").cast("long") * 4
              + F.when(F.col("status") == F.lit("ok"), 2).otherwise(0)
              + F.when(reply_ok, 1).otherwise(0))
    aggs = [F.max(F.when(F.col("stage") == F.lit(stage), packed)).alias(f"_{stage}")
            for stage in STAGES]
    grouped = calls.groupBy("job", *SLOT_KEY).agg(*aggs)
    for stage in STAGES:
        grouped = grouped.withColumn(
            f"{stage}_ok", F.coalesce(F.pmod(F.col(f"_{stage}"), F.lit(4)) == 3, F.lit(False)))
    return (grouped.withColumn("ok", F.col("answer_ok") & F.col("feedback_ok"))
            .drop(*(f"_{stage}" for stage in STAGES)))


def failure_status(status: Column | str, ok: Column | str) -> Column:
    """The status to report for a failed request: 'empty' for a blank 'ok'."""
    status = F.col(status) if isinstance(status, str) else status
    ok = F.col(ok) if isinstance(ok, str) else ok
    return F.when(~ok & (status == F.lit("ok")), F.lit("empty")).otherwise(status)


def first_success_round(slots: DataFrame) -> DataFrame:
    """Per (run, question, sample): the lowest succeeding round and its texts.

    Used by the five-sample job, which redoes a failed slot in the next round.
    ``round`` is null when no round succeeded.
    """
    best = F.min_by(F.struct("round", "answer_text", "feedback_text"),
                    F.when(F.col("ok"), F.col("round")))
    return (slots
            .groupBy("run_id", "job", "qid", "sample_idx")
            .agg(best.alias("best"))
            .select("run_id", "job", "qid", "sample_idx",
                    F.col("best.round").alias("round"),
                    F.col("best.answer_text").alias("answer"),
                    F.col("best.feedback_text").alias("feedback")))
