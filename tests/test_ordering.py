"""Capped and unbounded numbering against sorted Python lists."""

import random

import pytest
from pyspark.sql import functions as F
from hanprep.operators.ordering import first_rows, number_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    # one hot group holding most rows, as a skewed run would
    return [(0 if rng.random() < 0.6 else rng.randint(1, 9), i, rng.random()) for i in range(3000)]


def _expected(rows, limit=None):
    out = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        cap = limit(g) if limit else len(members)
        out += [(g, k, seq) for seq, (_, k, _) in enumerate(members[:cap], 1)]
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g long, k long, v double").repartition(partitions)
    got = number_rows(df, ["g"], ["k"], partitions=partitions).select("g", "k", "seq")
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_first_rows_with_per_group_limit(spark, rows):
    df = (spark.createDataFrame(rows, "g long, k long, v double")
          .withColumn("cap", (F.col("g") * 7 + 5).cast("int")))
    got = first_rows(df, ["g"], ["k"], bound=100, limit=F.col("cap"), salt_buckets=4)
    want = _expected(rows, limit=lambda g: min(100, g * 7 + 5))
    assert sorted(map(tuple, got.select("g", "k", "seq").collect())) == want
