"""Ordered numbering, capped prefixes and batch numbers without one-task windows.

A plain ``row_number()`` over a run puts the whole run into one task; a run
may hold a third of all rows.  Two patterns avoid that:

* ``first_rows`` keeps the first ``limit`` rows of each group when the limit
  has a known upper bound.  Rows are first ranked inside salted sub-groups and
  cut at the bound, so the final per-group window sees at most
  ``salt_buckets * bound`` rows.
* ``number_rows`` numbers every row of each group with no bound.  It
  range-partitions on the ordering key, takes each row's position inside its
  partition, and adds the count of the group's rows in earlier partitions.
  The offset table has one row per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanprep.session import materialize


def _cols(names: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_rows(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
               bound: int, limit: Column | None = None, seq_col: str = "seq",
               salt_buckets: int = 64) -> DataFrame:
    """Keep and number (from 1) the first rows of each group in the given order.

    ``bound`` is a hard upper limit on the rows kept per group; ``limit`` is an
    optional per-row column (for example a per-run target) that may be lower.
    The ordering must be unique within a group for the result to be exact.
    """
    if bound < 1:
        raise ValueError("bound must be at least 1")
    order = _cols(order_cols)
    salt = F.pmod(F.xxhash64(*order), F.lit(salt_buckets))
    pre = (df.withColumn("_salt", salt)
             .withColumn("_local_rank", F.row_number().over(
                 Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .filter(F.col("_local_rank") <= F.lit(bound))
             .drop("_local_rank"))
    numbered = pre.withColumn(
        seq_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    keep = F.col(seq_col) <= F.lit(bound)
    if limit is not None:
        keep = keep & (F.col(seq_col) <= limit)
    return numbered.filter(keep).drop("_salt")


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str],
                seq_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number every row of each group from 1 in the given (unique) order.

    Sampling for the range partitions runs ``df`` once more, so store the
    result of a costly stage before numbering it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    # positions must not move between the two uses below
    ranged = materialize(ranged)
    stats = (ranged.groupBy("_pid", *group_cols)
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_pid")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (ranged.join(offsets.drop("_n"), ["_pid", *group_cols])
            .withColumn(seq_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_first", "_offset"))


def batch_number(seq: Column | str, size: int = 200) -> Column:
    """Batch of a 1-based row number: rows 1..size are batch 1, and so on."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    return (F.floor((seq - 1) / F.lit(size)) + 1).cast("int")
