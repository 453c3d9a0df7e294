"""The generation operator: retries, statuses, call counts and stored results."""

import pytest

from hanprep.operators.generation import (
    BlockedError, GenerationSettings, HashBackend, RateLimitError, RetryPolicy, call_with_retry,
    generate,
)


class Scripted:
    """Replies from a script per prompt; counts calls.  Made-up replies for tests."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}
        self.calls = []

    def __call__(self, prompt, **kwargs):
        self.calls.append((prompt, kwargs.get("attempt")))
        step = self.script[prompt].pop(0)
        if isinstance(step, Exception):
            raise step
        return step


def settings(waits=(2.0, 4.0, 8.0)):
    slept = []
    return GenerationSettings(retry=RetryPolicy(3, waits), sleep=slept.append), slept


def test_rate_limited_twice_then_success():
    backend = Scripted({"p": [RateLimitError(), RateLimitError(), "  done\n"]})
    s, slept = settings()
    assert call_with_retry(backend, "p", s) == ("done", "ok", 3)
    assert slept == [2.0, 4.0]


def test_linear_waits():
    backend = Scripted({"p": [RateLimitError(), RateLimitError(), "x"]})
    s, slept = settings((4.0, 6.0, 8.0))
    call_with_retry(backend, "p", s)
    assert slept == [4.0, 6.0]


@pytest.mark.parametrize("script,expected", [
    ([RateLimitError()] * 3, ("", "rate_limited", 3)),
    ([BlockedError()], ("", "blocked", 1)),
    ([ValueError("boom")], ("", "error", 1)),
    (["   "], ("", "empty", 1)),
])
def test_failures(script, expected):
    s, _ = settings()
    assert call_with_retry(Scripted({"p": script}), "p", s) == expected


def test_hash_backend_matches_rule():
    import hashlib
    h = hashlib.md5("Q: x|1|2".encode()).hexdigest()
    want = "" if h[0] in "01" else "gen:" + h
    assert HashBackend()("Q: x", sample_idx=1, attempt=2) == want


def test_each_row_is_sent_once_and_stored(spark):
    calls = spark.sparkContext.accumulator(0)

    def backend(prompt, **kwargs):
        calls.add(1)
        return "r:" + prompt

    df = spark.createDataFrame([(i, f"p{i}") for i in range(20)] + [(99, None)],
                               "id long, prompt string")
    out = generate(df, "prompt", backend)
    out.filter("status = 'ok'").count()
    out.groupBy("status").count().collect()
    out.orderBy("id").collect()
    assert calls.value == 20
    rows = {r.id: r for r in out.collect()}
    assert rows[3].text == "r:p3" and rows[3].calls == 1
    assert rows[99].status == "no_prompt" and rows[99].calls == 0


def test_failed_answer_gets_no_feedback_call(spark):
    from hanprep.plans.questions import add_feedback
    seen = []

    def backend(prompt, **kwargs):
        seen.append(prompt)
        return "fb"

    answers = spark.createDataFrame([(1, "q1", "a1"), (2, "q2", ""), (3, "q3", None)],
                                    "qid long, question string, answer string")
    out = add_feedback(answers, backend)
    assert [r.qid for r in out.collect()] == [1]


def test_fill_stops_at_max_rounds(spark):
    from hanprep.plans.questions import fill

    def backend(prompt, **kwargs):
        # made-up: question "never" always fails, "late" succeeds from attempt 2 on
        if "never" in prompt:
            return ""
        if "late" in prompt and kwargs["attempt"] < 2:
            return ""
        return "ok"

    bank = spark.createDataFrame([(1, "never"), (2, "late"), (3, "easy")],
                                 "qid long, question string")
    got = {(r.qid, r.sample_idx): r.round for r in fill(bank, backend, n=2, max_rounds=3).collect()}
    assert got == {(2, 0): 2, (2, 1): 2, (3, 0): 0, (3, 1): 0}


def test_prompts_are_sent_once(spark, sent_characters):
    rows = spark.range(3).selectExpr("id", "repeat('x', 1000) AS prompt")
    assert generate(rows, "prompt", HashBackend(), attempt=1).count() == 3
    assert sent_characters() == [3000]
