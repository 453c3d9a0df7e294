"""The dataset completed from the log: which slots are asked for, and what a restart asks again."""

import json

import pytest

from hanprep.operators.generation import GenerationSettings
from hanprep.plans import top_up
from hanprep.plans.questions import SHORT_PROMPTS
from hanprep.sources.editions import read_published_files
from hanprep.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_views, rows_of


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_top_up_equals_sql(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    pairs = top_up.levelled_top_up(spark, folder, str(tmp_path))
    assert_same_rows(pairs, duck_views(folder), top_up.TOP_UP_SQL)
    files = {r.file.rsplit("_", 1)[1]: json.loads(r.content)
             for r in read_published_files(spark, f"{tmp_path}/files").collect()}
    written = [record for n in range(1, len(files) + 1) for record in files[f"{n}.json"]]
    assert [(r["질문"], r["답변 수준"]) for r in written] == [
        (r.question, r.level) for r in pairs.orderBy("qid", "level").collect()]
    assert all(len(f) == 200 for name, f in files.items() if name != f"{len(files)}.json")


def test_only_open_slots_are_asked_once(spark, sf001, tmp_path):
    bank = read_table(spark, sf001, "question_bank").filter("qid < 1020")
    calls = read_table(spark, sf001, "generation_calls")
    asked = spark.sparkContext.accumulator(0)

    def backend(prompt, **_):
        asked.add(1)
        return "text"

    def run(calls):
        before = asked.value
        rows = top_up.top_up(bank, calls, backend, str(tmp_path), SHORT_PROMPTS, GenerationSettings())
        return rows_of(rows), asked.value - before
    early = calls.filter("logged_at < '2026-04-15'")
    first, calls_made = run(early)
    new = [r for r in first if r[5] == "new"]
    assert calls_made == 2 * len(new) > 0 and len(new) < len(first)
    assert run(early.unionByName(early)) == (first, 0)  # repeated log rows, and a later run
    # The log fills more slots later: their pairs come from there, and nothing is asked.
    later, calls_made = run(calls)
    assert calls_made == 0 and len(later) == len(first)
    assert sum(r[5] == "new" for r in later) < len(new)
