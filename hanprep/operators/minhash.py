"""Near-duplicate texts within groups, by MinHash banding and exact checking.

Texts are token sets (split on Unicode white space).  Each text gets
``bands * rows`` MinHash values; two texts of the same group become a
candidate pair when all ``rows`` values of one band agree, and every
candidate's Jaccard similarity is then computed exactly.  Only texts that
share a band bucket are ever paired, never all texts of a group, and no
returned pair is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanprep.functions.text import WHITESPACE_CLASS
from hanprep.session import materialize

# 12 bands of 5 values: a pair at Jaccard 0.8 meets with probability
# 1 - (1 - 0.8^5)^12 > 0.99, a pair at 0.1 with probability below 0.0002.
BANDS = 12
ROWS = 5


def tokens(text: str) -> Column:
    """The distinct white-space-separated tokens of ``text``."""
    return F.array_distinct(F.filter(F.split(text, WHITESPACE_CLASS + "+"),
                                     lambda t: t != F.lit("")))


def signatures(texts: DataFrame, key: list[str], text: str, n: int) -> DataFrame:
    """``n`` MinHash values (``_m0`` ...) of each text's token set.

    Tokens are exploded into rows, each 64-bit hash is split into two 32-bit
    halves (two hash functions per call), and the minima are taken by a hash
    aggregation that combines map-side; all of it is generated code.
    """
    calls = (n + 1) // 2
    per_token = (texts.select(*key, F.explode(tokens(text)).alias("_tok"))
                 .select(*key, *(F.xxhash64("_tok", F.lit(i)).alias(f"_h{i}")
                                 for i in range(calls))))
    mins = []
    for i in range(calls):
        mins.append(F.min(F.col(f"_h{i}").bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"_m{2 * i}"))
        mins.append(F.min(F.shiftrightunsigned(f"_h{i}", 32)).alias(f"_m{2 * i + 1}"))
    return per_token.groupBy(*key).agg(*mins[:n])


def similar_pairs(texts: DataFrame, group: str, text: str, threshold: float = 0.8,
                  bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs ``(group, text_a, text_b, jaccard)`` of distinct texts of one group
    with token Jaccard at or above ``threshold`` (``text_a < text_b``).

    Bands carry a 64-bit id of (group, text) instead of the text; texts are
    joined back for candidate pairs only.
    """
    items = materialize(texts.select(F.col(group).alias("_g"), F.col(text).alias("_t"))
                        .distinct().withColumn("_id", F.xxhash64("_g", "_t")))
    sig = signatures(items, ["_g", "_id"], "_t", bands * rows)
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*(F.col(f"_m{i}") for i in range(b * rows, (b + 1) * rows)))
                 .alias("bucket"))
        for b in range(bands)])
    # both join sides read the same stored band table
    buckets = materialize(sig.select("_g", "_id", F.explode(band_keys).alias("k"))
                          .select("_g", "_id", "k.band", "k.bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = (a.join(b, (F.col("a._g") == F.col("b._g")) & (F.col("a.band") == F.col("b.band"))
                         & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col("a._id") < F.col("b._id")))
                  .select(F.col("a._g").alias("_g"), F.col("a._id").alias("_ia"),
                          F.col("b._id").alias("_ib"))
                  .dropDuplicates())
    left = items.select("_g", F.col("_id").alias("_ia"), F.col("_t").alias("_x"))
    right = items.select("_g", F.col("_id").alias("_ib"), F.col("_t").alias("_y"))
    pairs = (candidates.join(left, ["_g", "_ia"]).join(right, ["_g", "_ib"])
             .select(F.col("_g").alias(group), F.least("_x", "_y").alias("text_a"),
                     F.greatest("_x", "_y").alias("text_b")))
    ta, tb = tokens("text_a"), tokens("text_b")
    scored = pairs.withColumn(
        "jaccard", F.size(F.array_intersect(ta, tb)) / F.size(F.array_union(ta, tb)))
    return scored.filter((F.col("jaccard") >= threshold) & (F.col("text_a") != F.col("text_b")))
