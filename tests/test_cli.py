"""The command-line entry point."""
from hanprep.jobs import JOBS


def test_every_job_is_documented():
    assert len(JOBS) >= 60
    assert all(callable(job) and (job.__doc__ or "").strip() for job in JOBS.values())
