"""Runs stopped after any step: what a restart asks again, and what is stored in the end."""

from collections import Counter

from pyspark.sql import functions as F

from hanprep.operators.calllog import SLOT_KEY
from hanprep.plans.stored_requests import ask_in_waves, stored_outcomes
from tests.conftest import rows_of


def test_stopped_run_repeats_no_stored_request(spark, tmp_path):
    slots = spark.range(12).select(
        F.lit("v3").alias("job"), F.lit(1).cast("long").alias("run_id"), F.col("id").alias("qid"),
        F.lit(1).alias("level"), F.lit(0).alias("sample_idx"), F.lit(0).alias("round"))
    asked = Counter()

    def ask(rows, stage):  # made-up replies; some answers fail or are blank
        asked.update((stage, r.qid) for r in rows.collect())
        status = F.when(F.col("qid") % 5 == 1, "blocked").otherwise("ok")
        text = F.lit("") if stage == "answer" else F.concat("answer", F.lit("!"))
        return rows.withColumns({"status": status, "reply": F.when(F.col("qid") % 5 == 2, text)
                                 .otherwise(F.concat(F.lit(stage), F.col("qid")))})

    def run(name, *stops):
        asked.clear()
        for stop in (*stops, None):
            ask_in_waves(slots, ask, f"{tmp_path}/{name}", waves=2, stop_after=stop)
        return rows_of(stored_outcomes(slots, f"{tmp_path}/{name}").select("stage", *SLOT_KEY, "status", "reply"))

    whole, requests = run("whole"), dict(asked)
    assert requests == ({("answer", q): 1 for q in range(12)}
                        | {("feedback", q): 1 for q in range(12) if q % 5 not in (1, 2)})
    assert len(whole) == len(requests)
    for name, stops in {"early": (0, 1), "late": (3,)}.items():
        assert run(name, *stops) == whole
        assert asked == requests
    assert stored_outcomes(slots, f"{tmp_path}/none").count() == 0
