"""Checks and packing of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite numbers and the usual length.

    The usual length is the most common one (of equally common ones, the greater).
    """
    known = vectors.filter(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = known.groupBy(F.size("embedding").alias("n")).count().filter("n > 0")
    usual = lengths.agg(F.max(F.struct("count", "n")).alias("m")).first()["m"]
    return known.filter(F.size("embedding") == (usual["n"] if usual else -1))


def pack_number(key: Column, rows: Column, size: int) -> Column:
    """A number that deals ``rows`` rows of a group into packs of about ``size``."""
    return F.pmod(F.xxhash64(F.lit("pack"), key), F.ceil(rows / size).cast("long"))


def matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)
