"""Generation runs: caps in waves, stored results and restarts."""

import pytest
from pyspark.sql import functions as F

from hanprep.operators.generation import HashBackend
from hanprep.plans import questions as q
from hanprep.plans import runs
from hanprep.plans.runs import (
    ResultStore, levelled_run, levelled_slots, run_waves,
    single_pair_run,
)
from tests.conftest import rows_of


class Counting:
    """The test backend, counting calls per prompt (made-up replies)."""

    def __init__(self, spark, fail_every=None):
        self.inner = HashBackend()
        self.calls = spark.sparkContext.accumulator(0)

    def __call__(self, prompt, **kwargs):
        self.calls.add(1)
        return self.inner(prompt, **kwargs)


def _bank(spark, n):
    # made-up questions
    return spark.createDataFrame([(i, f"question {i}") for i in range(1, n + 1)],
                                 "qid long, question string")


def _sequential(bank_rows, cap):
    """The sequential loop: levels 1-4 per question in order, stop at the cap."""
    backend = HashBackend()
    out, attempted = [], 0
    for qid, question in bank_rows:
        for level in (1, 2, 3, 4):
            if cap is not None and len(out) >= cap:
                return out, attempted
            attempted += 1
            answer = backend(f"L{level} Q: {question}")
            if not answer:
                continue
            feedback = backend(f"Q: {question}\nA: {answer}")
            if feedback:
                out.append((qid, level, question, answer, feedback))
    return out, attempted


def test_uncapped_run_equals_stub_pairs(spark, tmp_path):
    bank = _bank(spark, 12)
    rows = levelled_run(bank, HashBackend(), str(tmp_path / "s"), prompts=q.SHORT_PROMPTS)
    got = rows_of(rows.select("qid", "level", "question", "answer", "feedback"))
    assert got == rows_of(q.levelled_pairs(bank, HashBackend()))


def test_capped_run_matches_sequential_loop(spark, tmp_path):
    bank_rows = [(i, f"question {i}") for i in range(1, 16)]
    bank = spark.createDataFrame(bank_rows, "qid long, question string")
    backend = Counting(spark)
    rows = levelled_run(bank, backend, str(tmp_path / "s"), cap=17, prompts=q.SHORT_PROMPTS)
    want, attempted = _sequential(bank_rows, 17)
    got = [tuple(r)[2:] for r in rows.orderBy("seq").collect()]
    assert got == want
    answered = sum(1 for qid, question in bank_rows for level in (1, 2, 3, 4)
                   if HashBackend()(f"L{level} Q: {question}"))
    assert backend.calls.value <= attempted + answered


def test_restart_sends_no_stored_request(spark, tmp_path):
    bank = _bank(spark, 10)
    store = str(tmp_path / "s")
    first = Counting(spark)
    levelled_run(bank.filter("qid <= 4"), first, store)  # the stopped run reached question 4
    second = Counting(spark)
    resumed = levelled_run(bank, second, store)
    whole = levelled_run(bank, HashBackend(), str(tmp_path / "w"))
    assert rows_of(resumed) == rows_of(whole)
    stored = ResultStore(spark, store).results()
    assert stored.count() == 40
    assert second.calls.value <= 2 * 24  # only the six new questions' slots


def test_single_pairs_are_numbered(spark, tmp_path):
    bank = _bank(spark, 3)
    rows = single_pair_run(bank, HashBackend(), str(tmp_path / "s"))
    assert rows.count() <= 3 and [r.seq for r in rows.orderBy("seq").collect()] == list(
        range(1, rows.count() + 1))
    assert rows.filter(F.col("feedback") == "").count() == 0


def test_settings_reach_the_backend(spark, tmp_path):
    def backend(prompt, *, temperature, max_tokens, **_):
        return f"{temperature} {max_tokens}"

    single = single_pair_run(_bank(spark, 1), backend, str(tmp_path / "a"))
    assert rows_of(single.select("answer", "feedback")) == [("0.7 500", "0.7 500")]
    levels = levelled_run(_bank(spark, 1), backend, str(tmp_path / "b"))
    assert {r.level: (r.answer, r.feedback) for r in levels.collect()} == {
        level: (f"{t} 550", "0.5 550") for level, t in q.LEVEL_TEMPERATURES}


def test_uncapped_run_stores_waves_of_bounded_size(spark, tmp_path):
    backend = Counting(spark)
    store = ResultStore(spark, str(tmp_path / "s"))
    slots = levelled_slots(_bank(spark, 10))
    for _ in range(2):  # the second run finds every slot stored
        results = run_waves(slots, backend, store, None, "L{level} Q: {question}", q.SHORT_PROMPTS,
                            wave_slots=15)
        assert results.count() == 40
        assert backend.calls.value == 40 + results.filter("answer_status = 'ok'").count()
    assert len(list((tmp_path / "s").glob("wave=*"))) == 3


def test_stop_between_answers_and_feedback_repeats_no_answer(spark, tmp_path, monkeypatch):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    backend, store = Counting(spark), str(tmp_path / "s")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(runs, "add_feedback", stop)
        levelled_run(_bank(spark, 5), backend, store)
    assert backend.calls.value == 20
    resumed = levelled_run(_bank(spark, 5), backend, store)
    answered = ResultStore(spark, store).results().filter("answer_status = 'ok'").count()
    assert backend.calls.value == 20 + answered
    assert rows_of(resumed) == rows_of(levelled_run(_bank(spark, 5), HashBackend(), str(tmp_path / "w")))


def test_prompts_of_levels(spark, tmp_path):
    def echo(prompt, **_):
        return prompt

    rows = levelled_run(_bank(spark, 1), echo, str(tmp_path / "s"), prompts=q.LEVELLED_PROMPTS).collect()
    assert {r.level: r.answer for r in rows} == {
        level: t.format(question="question 1") for level, t in q.LEVELLED_PROMPTS.level_answer.items()}
    assert all("480" in r.feedback and r.answer in r.feedback for r in rows)
