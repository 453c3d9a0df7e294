"""Bounded samples of labelled rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, modulus: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key.

    A label with fewer rows keeps them all.  Rows without a label or key are
    left out.  Reruns choose the same rows.
    """
    known = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    parts = known.groupBy(label).agg((F.lit(per_class) / F.count(F.lit(1))).alias("_part"))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) / float(1 << 40)
    # One row for each label, all of which a model holds in memory anyway.
    return known.join(F.broadcast(parts), label).filter(place < F.col("_part")).drop("_part")
