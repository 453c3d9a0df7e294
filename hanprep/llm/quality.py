"""Text quality from compressed sizes.

Two zstandard dictionaries are built from texts labelled good and bad.  A text
is cut into small blocks, and every block is compressed with either dictionary.
The difference of the two total sizes per byte of text says which kind of text
it resembles, and a logistic curve fitted on further labelled texts turns it
into a probability of being good.

Defined cases: a null or empty text has no difference, and gets the curve's
value there; without texts of both labels every score is 0.5; rows without a
label aren't learned from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.labelled import remainder, sample_per_class
from hanprep.sources.tables import read_table

BLOCK = 256
DICTIONARY_BYTES = 1 << 16
FRAME_BYTES = 6
# Texts of each label that the dictionaries and the curve are fitted on.
SAMPLE_PER_LABEL = 1500


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents for good and bad text, and the curve's two numbers."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def difference(self) -> Callable[[str | None], float]:
        """A function that compares a text's sizes; positive values mean good."""
        good, bad = _compressor(self.good), _compressor(self.bad)

        def measure(text: str | None) -> float:
            data = (text or "").encode()
            saved = 0
            for start in range(0, len(data), BLOCK):
                block = data[start:start + BLOCK]
                saved += len(bad.compress(block)) - len(good.compress(block))
            return saved / max(1, len(data))
        return measure

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -500, 500)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                    write_dict_id=False)


def _dictionary(texts: list[str]) -> bytes:
    blocks = [data[i:i + 4 * BLOCK] for data in (t.encode() for t in texts)
              for i in range(0, len(data), 4 * BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"\0" * 8 + b"".join(blocks)[-DICTIONARY_BYTES:]


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton's method."""
    scale = max(float(np.std(x)), 1e-9)
    design, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame,
                per_label: int = SAMPLE_PER_LABEL) -> QualityModel | None:
    """Learn from a bounded sample of labelled documents; None without both labels.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``.  About ``per_label`` texts of each label are used: half for the
    dictionaries, half for the curve, weighted by how common the label is.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = sample_per_class(known, "quality", "doc_id", per_label)
    rows = (docs.select("doc_id", "text").filter("text != ''")
            .join(F.broadcast(chosen), "doc_id")  # bounded by the sample size
            .select("quality", "text", F.xxhash64("doc_id", "text").alias("place"))
            .orderBy("place").collect())
    texts = {label: [r["text"] for r in rows if r["quality"] == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return None
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]))
    measure = model.difference()
    x = [np.array([measure(t) for t in texts[label][1::2]]) for label in (0, 1)]
    share = [counts[label] / sum(counts.values()) for label in (0, 1)]
    total = sum(map(len, x))
    weight = np.concatenate([np.full(len(x[k]), share[k] * total / len(x[k])) for k in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(x[0]), len(x[1])])
    return QualityModel(model.good, model.bad, *_fit_curve(np.concatenate(x), y, weight))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a whole text is good."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = model.difference()
        for texts in batches:
            found = np.fromiter(map(measure, texts), np.float64, len(texts))
            yield pd.Series(model.probability(found))
    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose text scores at least ``least``, with their columns as they are."""
    score = quality_score(docs["text"], fit_quality(docs, labels))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       score.alias("score"))
    return rows.filter(F.col("score") >= least).select("document.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model that hasn't seen the labels of a third of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit_quality(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_score(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
