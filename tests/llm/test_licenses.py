"""Licence scans against a search at every word, on texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hanprep.llm.licenses import NOTICES, PHRASES, find_notices, scan_licenses

SCHEMA = "doc_id bigint, text string, label string, start int, place int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_texts() -> list[str | None]:
    chance = random.Random(5)
    pool = "gnu general public license apache cc by mit the of é MİT Kpache licenſe".split()
    texts = [None, "", "...", "MIT", "MIT License", "(MIT) LICENSE.", "mit license", " cc  by-cc/by ",
             "x " * 5000 + "Apache License" + " y" * 5000]
    for _ in range(400):
        texts.append("".join(chance.choice(pool) + chance.choice([" ", "-", "\n", ", ", "\x7f"])
                             for _ in range(chance.randint(1, 60))))
    return texts


def test_phrases_equal_a_full_search(spark):
    texts = made_texts()
    rows = [(i, t, "other", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[4], (4, "apache license", "x", 1, 2), (None, "cc by", "x", 1, 2)], SCHEMA)
    found = scan_licenses(docs).collect()
    assert len(found) == len(rows) + 3
    assert {(r.n_base, r.labels) for r in found if r.doc_id == 4} == {(1, "mit"), (1, "apache")}
    assert [r.labels for r in found if r.doc_id is None] == ["cc-by"]
    for row in found:
        if row.doc_id in (None, 4):
            continue
        words = words_of(texts[row.doc_id])
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words) and row.n_base == len(places), texts[row.doc_id]
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_changed_notices_are_found(spark):
    chance, rows, expected = random.Random(6), [], []
    for notice, label in NOTICES.items():
        words = notice.split()
        if len(words) > 12:
            at = chance.randint(4, len(words) - 4)
            rows.append(" ".join(["before"] * 9 + words[:at] + ["added", "words"] + words[at:]))
            expected.append((label, 9))
            rows.append(" ".join(words[:len(words) // 2]))  # half a notice is not enough
            expected.append(None)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(rows)], SCHEMA)
    found = find_notices(docs).filter("found AND NOT exact").groupBy("doc_id").agg(
        F.collect_set("label").alias("labels"), F.min("start").alias("start"))
    found = {r.doc_id: r for r in found.collect()}
    for i, wanted in enumerate(expected):
        if wanted:
            assert wanted[0] in found[i].labels and abs(found[i].start - wanted[1]) <= 2
        else:
            assert i not in found
    short = spark.createDataFrame([(1, "GNU General Public License, version 3", "x", 1, 2)], SCHEMA)
    assert scan_licenses(short).first().labels == "gpl,gpl-3.0"


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
