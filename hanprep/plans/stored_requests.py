"""Answer the slots of generation runs in waves, with every outcome stored.

The slots are divided into waves once, and each wave reads only its own slots
and outcomes.  A stopped job that is started again with the same folder goes on
where it stopped: it repeats no request whose outcome is stored, so it loses
at most the answers or the feedback of one wave.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanprep.operators.calllog import SLOT_KEY, STAGES
from hanprep.sources.files import finished_folders

# Takes slots, in the feedback stage with their ``answer``, and the stage.
# Returns the slots' key and ``job`` with ``status`` and ``reply``.
Ask = Callable[[DataFrame, str], DataFrame]


def _finished(path: str, prefix: str) -> str | None:
    found = finished_folders(path, prefix)
    return f"{path}/{found[0]}" if found else None


def _store(rows: DataFrame, path: str, prefix: str, *partition_by: str) -> str:
    """Write to a folder of its own, which counts only once it is complete."""
    folder = f"{path}/{prefix}{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    return folder


def ask_in_waves(slots: DataFrame, ask: Ask, path: str, waves: int, stop_after: int | None = None) -> None:
    """Ask for the answer of each slot, and for feedback where that succeeded.

    ``slots`` has ``job`` and the slot key; only the first start of a job reads
    it.  Outcomes of all kinds are stored under ``path``.  ``stop_after`` ends
    the job after so many newly stored steps, two of which make a wave.
    """
    spark, path = slots.sparkSession, path.rstrip("/")
    wave_of = F.pmod(F.xxhash64(*SLOT_KEY), F.lit(waves)).cast("int")
    divided = _finished(path, "slots=") or _store(
        slots.select("job", *SLOT_KEY, wave_of.alias("wave")), path, "slots=", "wave")
    stored = spark.read.parquet(divided)
    made = 0
    for wave in [r.wave for r in stored.select("wave").distinct().orderBy("wave").collect()]:
        asked = stored.filter(F.col("wave") == wave).drop("wave")
        for stage in STAGES:
            outcomes = _finished(path, f"{stage}={wave:06d}-")
            if not outcomes:
                if made == stop_after:
                    return
                replies = ask(asked, stage).select("job", *SLOT_KEY, F.lit(stage).alias("stage"),
                                                   F.lit(1).alias("attempt"), "status", "reply")
                outcomes, made = _store(replies, path, f"{stage}={wave:06d}-"), made + 1
            asked = (spark.read.parquet(outcomes).filter("status = 'ok' AND reply != ''")
                     .select("job", *SLOT_KEY, F.col("reply").alias("answer")))


def stored_outcomes(slots: DataFrame, path: str) -> DataFrame:
    """All outcomes stored so far, as a call log with one attempt for each request."""
    none = slots.select("job", *SLOT_KEY, F.lit("").alias("stage"), F.lit(1).alias("attempt"),
                        F.lit("").alias("status"), F.lit("").alias("reply")).limit(0)
    folders = [f"{path.rstrip('/')}/{f}" for stage in STAGES for f in finished_folders(path, f"{stage}=")]
    return slots.sparkSession.read.schema(none.schema).parquet(*folders) if folders else none
