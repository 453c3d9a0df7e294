"""Language identification by prediction by partial matching.

For every language, byte counts after contexts of up to three bytes are taken
from sample texts and then frozen.  The code length of a text is what an
arithmetic coder would need with these counts: each byte is coded in its
longest known context, or after an escape in the next shorter one.  The
language with the shortest code wins.

Each known sequence of four bytes has its code length stored for all
languages; sequences first met in a text are worked out once in each batch.

Defined cases: a null text or one without a letter is ``und`` with score 0;
equal code lengths go to the first language by name; without labelled texts
all are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.hashing import KeyIndex
from hanprep.llm.labelled import remainder, sample_per_class
from hanprep.llm.segments import text_groups
from hanprep.sources.tables import read_table

ORDER = 3
# Texts of each language that the counts are taken from.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


def _sequences(texts: Iterable[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ``order`` bytes before it, and the texts' lengths.

    Spaces stand before a text's first byte.
    """
    parts = [b" " * order + text.lower().encode() for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    codes = np.zeros(max(0, len(data) - order), np.int64)
    for k in range(order + 1):
        codes |= data[k:len(codes) + k] << 8 * (order - k)
    lengths = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(lengths)
    inside = np.ones(len(codes), bool)
    for k in range(1, order + 1):  # sequences that reach into the next text
        inside[ends[:-1] - k] = False
    return codes[inside], lengths - order


class _Level:
    """Code lengths of sequences of one length, for all languages."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], below: _Level | None) -> None:
        self.below = below
        keys = np.unique(np.concatenate([c[0] for c in counts]))
        contexts = np.unique(keys >> 8)
        bits = np.empty((len(keys), len(counts)), np.float32)
        self._escape = np.zeros((len(contexts) + 1, len(counts)), np.float32)
        lower = self._lower(keys)
        for k, (seen, times) in enumerate(counts):
            at = np.searchsorted(contexts, seen >> 8)
            total = np.bincount(at, weights=times, minlength=len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            known = kinds > 0
            self._escape[:-1, k][known] = np.log2((total + kinds)[known] / kinds[known])
            bits[:, k] = self._escape[np.searchsorted(contexts, keys >> 8), k] + lower[:, k]
            bits[np.searchsorted(keys, seen), k] = np.log2((total + kinds)[at] / times)
        self.bits = bits
        self._keys, self._contexts = KeyIndex(keys), KeyIndex(contexts)

    def _lower(self, keys: np.ndarray) -> np.ndarray:
        if self.below is None:
            return np.full((len(keys), 1), 8.0, np.float32).repeat(self._escape.shape[1], 1)
        return self.below.code_lengths(keys & ((1 << 8 * self.below.size) - 1))

    size = 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.find(keys)

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        """Bits of each sequence's last byte, by language."""
        at = self.places(keys)
        known = at < len(self.bits)
        out = np.empty((len(keys), self.bits.shape[1]), np.float32)
        out[known] = self.bits[at[known]]
        rest = keys[~known]
        if len(rest):
            out[~known] = self._escape[self._contexts.find(rest >> 8)] + self._lower(rest)
        return out


class LanguageModel:
    """Frozen counts of several languages."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER) -> None:
        self.languages = sorted(texts)
        self._order = order
        level = None
        for k in range(order + 1):
            counts = [np.unique(_sequences(texts[name], k)[0], return_counts=True)
                      for name in self.languages]
            level = _Level(counts, level)
            level.size = k + 1
        self._level = level

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each whole text takes in each language."""
        keys, lengths = _sequences(texts, self._order)
        out = np.zeros((len(texts), len(self.languages)))
        if not len(keys):
            return out
        at = self._level.places(keys)
        unknown = np.flatnonzero(at == len(self._level.bits))
        new, again = np.unique(keys[unknown], return_inverse=True)
        at[unknown] = len(self._level.bits) + again
        bits = np.concatenate([self._level.bits, self._level.code_lengths(new)])
        full = np.flatnonzero(lengths)
        starts = (np.cumsum(lengths) - lengths)[full]
        for k in range(len(self.languages)):
            out[full, k] = np.add.reduceat(bits[:, k][at], starts, dtype=np.float64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        bits = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, letters)]
        return names, np.where(letters, score, 0.0)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of each ``lang``; None if there are none."""
    rows = sample_per_class(docs.select("doc_id", "lang", "text").filter("text != ''"),
                            "lang", "doc_id", per_language).select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(texts) if texts else None


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` for a whole text."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for _, group in text_groups(texts):
                found = model.predict(group)
                names += found[0]
                scores.append(found[1])
            yield pd.DataFrame({"lang": names, "score": np.concatenate(scores or [np.zeros(0)])})
    return predict(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all documents from those outside the held-out fourth."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        predicted_language(docs["text"], model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
