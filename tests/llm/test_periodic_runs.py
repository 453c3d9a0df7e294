"""Repeated stretches against a search of every start and period, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from hanprep.llm.periodic_runs import collapse_runs, run_report

SCHEMA = "doc_id bigint, text string, runs string, start int, document string"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, found by comparing at every distance."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((i, j - i, q) for (i, j), q in found.items())


def looped(chance: random.Random, period: int, length: int) -> list[str]:
    part = [f"w{chance.randint(0, 9)}" for _ in range(period)]
    return (part * (length // period + 1))[:length]


def made_texts() -> list[str | None]:
    chance = random.Random(3)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a " * 3000, "a b " * 9, "\x1c a\x0b" * 7,
             "ab " * 20 + "x " + "ab " * 20]
    for alphabet in (1, 2, 3):
        texts += [" ".join(chance.choice("abc"[:alphabet]) for _ in range(chance.randint(1, 60)))
                  for _ in range(80)]
    for period in [*range(1, 40), 63, 64, 65, 127, 128, 129, 200]:
        for periods in (3.9, 4, 4.5, 9):
            inside = looped(chance, period, int(period * periods))
            texts.append(" ".join(looped(chance, 5, chance.randint(0, 9)) + inside + inside[:period // 2]
                                  + ["end"] * chance.randint(0, 7)))
    nested = looped(chance, 3, 14) + ["x"]
    return texts + [" ".join(nested * 5), " ".join((nested * 4 + ["y"]) * 4)]


def test_runs_equal_a_full_search(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "other", 1, "kept") for i, t in enumerate(texts)], SCHEMA)
    found = collapse_runs(docs, "doc_id", "document")
    digests = {r.doc_id: r for r in run_report(found).collect()}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed == collapsed
        told = digests[row.doc_id]
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        assert told.n_runs == len(runs)
        assert told.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert told.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (told.start, told.length, told.period) == best
        assert told.exponent_milli == (best[0] if best[0] is None else 1000 * best[1] // best[2])


def test_no_documents(spark):
    assert run_report(collapse_runs(spark.createDataFrame([], SCHEMA), "doc_id")).count() == 0
