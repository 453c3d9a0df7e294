"""Target row counts of the three generation jobs.

* ``v1``: five pairs per question, ``5n``.
* ``v2``: planned for five per question but capped at 1,000: ``min(1000, 5n)``.
* ``v3``: four levels per question, ``4n`` below 1,096 questions, else 1,096.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

V2_CAP = 1000
V3_QUESTION_LIMIT = 1096


def target_rows(job: Column | str, n_questions: Column | str) -> Column:
    job = F.col(job) if isinstance(job, str) else job
    n = F.col(n_questions) if isinstance(n_questions, str) else n_questions
    n = n.cast("long")
    return (F.when(job == "v1", n * 5)
            .when(job == "v2", F.least(F.lit(V2_CAP).cast("long"), n * 5))
            .when(job == "v3", F.when(n < V3_QUESTION_LIMIT, n * 4)
                  .otherwise(F.lit(V3_QUESTION_LIMIT).cast("long"))))


def target_rows_py(job: str, n: int) -> int:
    """The same policy for a single run, for plain Python callers and tests."""
    if job == "v1":
        return 5 * n
    if job == "v2":
        return min(V2_CAP, 5 * n)
    if job == "v3":
        return 4 * n if n < V3_QUESTION_LIMIT else V3_QUESTION_LIMIT
    raise ValueError(f"unknown job {job!r}")
