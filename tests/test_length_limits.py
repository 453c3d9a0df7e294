"""Length limits of generated pairs, at and around their bounds."""

import pytest
from pyspark.sql import functions as F

from hanprep.plans import length_limits
from tests.conftest import assert_same_rows, duck_views


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equals_sql_and_splits_all_pairs(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    beyond = length_limits.length_limit_check(spark, folder, str(tmp_path / "out"))
    assert_same_rows(beyond, duck_views(folder), length_limits.LENGTH_LIMITS_SQL)
    parts = [spark.read.parquet(f"{tmp_path}/out/pairs/within={side}").count() for side in ("true", "false")]
    shares = spark.read.parquet(f"{tmp_path}/out/shares").agg(F.sum("pairs"), F.sum("beyond")).first()
    assert parts[1] == beyond.count() and tuple(shares) == (sum(parts), parts[1])


def test_sentences(spark):
    cases = {"One. Two": 2, "One.": 1, "One": 1, "Really?! Yes...　So": 3, "v1.5 is out": 1, "a.\nb!": 2,
             "?!x": 1, ". .": 2, "Ends with quote.\"": 1}
    rows = spark.createDataFrame(list(cases.items()), "text string, n int")
    found = rows.select("text", length_limits.sentence_count(F.col("text")).alias("n"))
    assert {r.text: r.n for r in found.collect()} == cases


def test_texts_at_a_limit_keep_it(spark):
    # Made-up texts of given lengths.
    def slot(job, level, answer, feedback):
        return (job, 1, 1, level, 0, 0, answer, feedback, True)
    slots = [slot("v2", None, "😀" * 400, "f" * 500), slot("v2", None, "a" * 401, "f"),
             slot("v2", None, "a. b. c. d", "f"), slot("v1", None, "a. " * 9 + "b" * 900, "f" * 501),
             slot("v3", 1, "a. b.", "f" * 480), slot("v3", 1, "a. b. c", "f" * 481),
             slot("v3", 3, "a. b", "f"), slot("v3", 4, "a. b. c. d. e.", "f"), slot("v3", 9, "a", "f")]
    checked = length_limits.check_lengths(spark.createDataFrame(
        slots, "job string, run_id long, qid long, level int, sample_idx int, round int, "
               "answer_text string, feedback_text string, ok boolean").coalesce(1))
    assert [(r.answer_ok, r.feedback_ok) for r in checked.collect()] == [
        (True, True), (False, True), (False, True), (True, False), (True, True), (False, False),
        (False, True), (True, True), (True, True)]
