"""Call-log reports and datasets against DuckDB statements of the same rules."""

import pytest

from hanprep.plans import generation_log as gl
from tests.conftest import rows_of


def test_latency_quantiles_within_rank_error(spark, sf001, duck_sf001):
    got = {(r.job, r.stage): r for r in gl.latency_quantiles(spark, sf001).collect()}
    lat = duck_sf001.execute(
        "SELECT job, stage, list(latency_ms ORDER BY latency_ms) FROM "
        "(SELECT DISTINCT call_id, job, stage, latency_ms FROM generation_calls "
        " WHERE latency_ms IS NOT NULL) GROUP BY ALL").fetchall()
    assert len(got) == len(lat)
    for job, stage, values in lat:
        row = got[(job, stage)]
        n = len(values)
        assert row.calls == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks, f"{v} not a latency of {job}/{stage}"
            best = min(abs(r - q * n) for r in ranks)
            assert best <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_packed_success_agrees_with_full_resolution(spark, scale):
    from hanprep.operators.calllog import SLOT_KEY, slot_outcomes, slot_success
    from hanprep.sources.tables import read_table
    from tests.conftest import data_dir
    calls = read_table(spark, data_dir(scale), "generation_calls")
    cols = ["job", *SLOT_KEY, "answer_ok", "feedback_ok", "ok"]
    assert rows_of(slot_success(calls).select(*cols)) == rows_of(slot_outcomes(calls).select(*cols))
