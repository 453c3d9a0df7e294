"""Model generation over tables with a caller-supplied backend.

A backend is any callable ``backend(prompt, *, sample_idx, attempt,
temperature, max_tokens) -> str``.  It signals a rate limit by raising
``RateLimitError`` and a refused (blocked) prompt by raising ``BlockedError``;
any other exception counts as a failed call.  Only rate limits are retried.

``generate`` runs the backend inside ``mapInArrow``: Spark spreads rows over
tasks, each task calls the backend for the rows of its partition, and the
result is checkpointed straight away.  Model calls are costly and not
deterministic, so nothing downstream may recompute them: without the
checkpoint a filter, a join or a second action over the result would call the
model again.  Task retries can still repeat calls of a failed task
(at-least-once), so keep speculative execution off.
"""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hanprep.session import materialize


class RateLimitError(Exception):
    """The backend asks the caller to slow down; the call may be retried."""


class BlockedError(Exception):
    """The backend refused the prompt (for example a safety block)."""


@dataclass(frozen=True)
class RetryPolicy:
    """At most ``max_calls`` calls per row; ``waits[k]`` seconds after the
    (k+1)-th consecutive rate limit."""

    max_calls: int = 3
    waits: tuple[float, ...] = (2.0, 4.0, 8.0)

    def wait(self, k: int) -> float:
        if not self.waits:
            return 0.0
        return self.waits[min(k, len(self.waits) - 1)]


@dataclass(frozen=True)
class GenerationSettings:
    retry: RetryPolicy = field(default_factory=RetryPolicy)
    max_tokens: int | None = None
    temperature: float | None = None  # for rows that have none of their own
    min_interval: float = 0.0  # pause after every call, per task
    sleep: Callable[[float], None] = time.sleep


class HashBackend:
    """A deterministic offline backend for dry runs and tests.

    For prompt ``p``, sample index ``s`` and attempt ``a`` it takes
    ``h = md5(p + '|' + s + '|' + a)`` in lowercase hex and replies '' when
    ``h`` starts with '0' or '1' (about one reply in eight fails), otherwise
    ``'gen:' + h``.  It never rate-limits.
    """

    def __call__(self, prompt: str, *, sample_idx: int = 0, attempt: int = 0,
                 temperature: float | None = None, max_tokens: int | None = None) -> str:
        h = hashlib.md5(f"{prompt}|{sample_idx}|{attempt}".encode("utf-8")).hexdigest()
        return "" if h[0] in "01" else "gen:" + h


def _is_a(error: Exception, kind: type[Exception]) -> bool:
    """Whether ``error`` is of ``kind``, by name.

    This package's code travels to the workers by value.  A backend from a
    module that workers import raises the imported twin of these classes.
    """
    return any((c.__module__, c.__qualname__) == (kind.__module__, kind.__qualname__)
               for c in type(error).__mro__)


def call_with_retry(backend, prompt: str, settings: GenerationSettings, raw: bool = False,
                    **kwargs) -> tuple[str, str, int]:
    """One row's completion: (stripped or, with ``raw``, unstripped text, status, calls)."""
    retry = settings.retry
    calls = 0
    status = "error"
    text = ""
    for k in range(retry.max_calls):
        calls += 1
        try:
            reply = backend(prompt, **kwargs)
        except Exception as error:
            if _is_a(error, RateLimitError):
                status = "rate_limited"
                if k + 1 < retry.max_calls:
                    settings.sleep(retry.wait(k))
                    continue
            else:
                status = "blocked" if _is_a(error, BlockedError) else "error"
            break
        finally:
            if settings.min_interval > 0:
                settings.sleep(settings.min_interval)
        text = (reply or "").strip()
        status = "ok" if text else "empty"
        if raw:
            text = reply or ""
        break
    return text, status, calls


def _lit_or_col(value, default_type: str) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value).cast(default_type)


def generate(df: DataFrame, prompt: str | Column, backend, *,
             sample_idx: str | Column | int = 0, attempt: str | Column | int = 0,
             temperature: str | Column | float | None = None,
             settings: GenerationSettings | None = None,
             output: Sequence[str] = ("text", "status", "calls"),
             partitions: int | None = None, store: bool = True, raw: bool = False) -> DataFrame:
    """Add the backend's stripped completion, its status and the call count.

    Status is ``ok`` (non-blank reply), ``empty``, ``blocked``,
    ``rate_limited`` (still limited after the last allowed call), ``error``,
    or ``no_prompt`` for a null prompt, which is never sent.  With ``store``
    the result is checkpointed before it is returned.  With ``raw`` the text
    column holds the reply as received instead of stripped.
    """
    settings = settings or GenerationSettings()
    text_col, status_col, calls_col = output
    named = isinstance(prompt, str) and prompt in df.columns  # then it needn't be sent twice
    staged = df if named else df.withColumn("_prompt", _lit_or_col(prompt, "string"))
    prompt_at = df.columns.index(prompt) if named else len(df.columns)
    staged = (staged.withColumn("_sample", _lit_or_col(sample_idx, "int"))
              .withColumn("_attempt", _lit_or_col(attempt, "int"))
              .withColumn("_temperature", F.coalesce(
                  _lit_or_col(temperature, "double"),
                  F.lit(settings.temperature).cast("double"))))
    # calls dominate the cost: balance rows over every task slot of the cluster
    staged = staged.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)
    kept = len(df.columns)
    schema = StructType(df.schema.fields + [StructField(text_col, StringType(), True),
                                            StructField(status_col, StringType(), True),
                                            StructField(calls_col, IntegerType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, statuses, counts = [], [], []
            for p, s, a, t in zip(batch.column(prompt_at), *batch.columns[-3:]):  # one text at a time
                text, status, calls = None, "no_prompt", 0
                if p.is_valid:
                    temp = t.as_py()
                    text, status, calls = call_with_retry(
                        backend, p.as_py(), settings, raw, sample_idx=int(s.as_py()), attempt=int(a.as_py()),
                        temperature=None if temp is None or math.isnan(temp) else temp,
                        max_tokens=settings.max_tokens)
                texts.append(text)
                statuses.append(status)
                counts.append(calls)
            made = [pa.array(texts, pa.string()), pa.array(statuses, pa.string()), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(batch.columns[:kept] + made, names=schema.names)

    result = staged.mapInArrow(run, schema)
    return materialize(result) if store else result


def drop_failed(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose generated ``column`` is a non-empty text."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != F.lit("")))
