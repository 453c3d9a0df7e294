"""Question-bank and generation jobs against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from hanprep.plans import questions as q
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (q.question_quarantine, q.QUARANTINE_SQL),
    (q.duplicate_questions, q.DUPLICATES_SQL),
    (q.question_bank_merge, q.CANONICAL_BANK_SQL),
    (q.expand_levels, q.EXPAND_LEVELS_SQL),
    (q.repeat_slots, q.REPEAT_SLOTS_SQL),
    (q.render_prompts, q.RENDER_PROMPT_SQL),
    (q.one_answer, q.GENERATE_SQL),
    (q.generate_answers, q.GENERATE_ANSWERS_SQL),
    (q.generate_level_answers, q.LEVEL_ANSWERS_SQL),
    (q.levelled_pairs_stub, q.LEVELLED_STUB_SQL),
    (q.fill_quota, q.FILL_QUOTA_SQL),
    (q.generate_feedback, q.GENERATE_FEEDBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


def test_distinct_estimate_within_two_percent(spark, sf001, duck_sf001):
    got = {r.category: r for r in q.distinct_questions_estimate(spark, sf001).collect()}
    from hanprep.plans.questions import _NORM
    exact = duck_sf001.execute(
        f"SELECT category, count(*), count(DISTINCT n) FROM "
        f"(SELECT category, {_NORM} AS n FROM question_bank WHERE question IS NOT NULL) "
        f"WHERE n <> '' GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for category, rows, distinct in exact:
        assert got[category].rows == rows
        assert abs(got[category].estimate - distinct) <= 0.02 * distinct + 1


def test_render_prompt_keeps_braces_and_rejects_null(spark):
    # made-up questions with template-like text
    bank = spark.createDataFrame(
        [(1, "{key} and %s and 100%"), (2, None), (3, " spaced ")], "qid long, question string")
    got = {(r.qid, r.level): r.prompt for r in q.level_prompts(bank).collect()}
    assert got[(1, 2)] == "L2 Q: {key} and %s and 100%"
    assert got[(3, 4)] == "L4 Q:  spaced "
    assert not any(k[0] == 2 for k in got)


def test_repeat_needs_positive_n(spark):
    bank = spark.createDataFrame([(1, "a")], "qid long, question string")
    with pytest.raises(ValueError):
        q.repeat(bank, 0)
    assert rows_of(q.repeat(bank, 2)) == [(1, 0, "a"), (1, 1, "a")]


def test_unknown_level_is_an_error(spark):
    df = spark.createDataFrame([(5,)], "level int")
    with pytest.raises(Exception, match="unknown answer level"):
        df.select(q.checked_temperature()).collect()


def test_merge_is_idempotent(spark, sf001):
    from hanprep.sources.tables import read_table
    bank = read_table(spark, sf001, "question_bank")
    once = q.merge_bank(None, bank)
    twice = q.merge_bank(once, bank)
    assert rows_of(once) == rows_of(twice)


def test_merging_the_bank_again_changes_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "bank")
    first = rows_of(q.question_bank_merge(spark, sf001, path))
    assert first and rows_of(q.question_bank_merge(spark, sf001, path)) == first


def test_question_keys_fold_latin_case_and_space(spark):
    from hanprep.functions.text import question_key
    # made-up questions differing in case, white space and Unicode form
    df = spark.createDataFrame([("API　 설계",), (" api 설계\n",), ("api 설계",)], "question string")
    keys = {r[0] for r in df.select(question_key("question")).collect()}
    assert keys == {"api 설계"}
