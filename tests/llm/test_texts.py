"""Text operators on small made-up rows, among them odd ones, and on stored tables."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hanprep.llm import language, mixing, near_duplicates, passages, quality, subwords, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank int, document string"
ODD_TEXTS = ["", " ", "a", "  a  b\tc\n ", "a" * 3000, " " * 100, "x" + " " * 37 + "y", "한국어 문장 面试",
             "　x​ 👩‍👩‍👧", "▁▁ ▁a ▁", "<s></s><|endoftext|>", "it's 'll   b", "abc  ", "\x00\x1c \x85"]


def words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("aeioustrlnm") for _ in range(chance.randint(3, 8))) for _ in range(count)]


def documents(spark, rows):
    """Rows of (doc_id, text, source), with further columns whose names operators use too."""
    return spark.createDataFrame([(i, t, None, s, len(t or ""), 7, "kept") for i, t, s in rows], SCHEMA)


def test_subwords_equal_the_library():
    tokenizer = subwords.SubwordTokenizer(subwords.read_model())
    chance = random.Random(1)
    texts = ODD_TEXTS + ["".join(chance.choice(["ab", "tion", "the", " ", "\n", "é", "가", "👍", "11"])
                                 for _ in range(40)) for _ in range(500)]
    ids, lengths = tokenizer.encode(texts)
    library = sentencepiece.SentencePieceProcessor(model_proto=subwords.read_model())
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library.encode(texts, add_eos=True)
    assert tokenizer.decode(ids, lengths) == [library.decode(library.encode(t)) for t in texts]


def test_token_files_round_trip(spark, tmp_path):
    rows = [(None, "no id", "s"), (5, None, "s"), (5, "same id", "s"), (5, "same id", "s"),
            *[(100 - i, t, "s") for i, t in enumerate(ODD_TEXTS)],
            (200, "one <|endoftext|> two<|endoftext|>", "s"), (201, "after it", "s")]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, rows), token_files.read_definition(), path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    library = Tokenizer.from_str(token_files.read_definition())
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_mix_reaches_targets(spark):
    chance = random.Random(2)
    rows = [(i, " ".join(["w"] * chance.randint(0, 40)), chance.choice(["a", "b", "c", "d", None]))
            for i in range(3000)] + [(None, None, "a"), (3, "w w", "b"), (3, "w w", "b")]
    docs = documents(spark, rows)
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, left, open_ = {}, 1.5 * sum(size.values()), set(size)
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in full}
        left, open_ = left - sum(2 * size[s] for s in full), open_ - full
    target |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert taken == pytest.approx(target, rel=0.01)
    assert Counter(mixed.collect()) == Counter(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixed.filter("doc_id > 3").groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_near_duplicates_against_all_pairs(spark):
    base = [words(k, 120) for k in range(4)]
    rows = [(None, None, "s"), (900, None, "s"), (901, "", "s"), (902, "?!", "s"), (903, "?!", "s"),
            (904, "one two", "s"), (905, "One, two", "s"), (None, " ".join(base[0]), "s")]
    for i in range(60):
        copy, chance = list(base[i % 4]), random.Random(i)
        for _ in range(i % 5):
            copy[chance.randrange(len(copy))] = f"new{i}"
        rows.append((i, " ".join(copy), "s"))
    rows.append(rows[-1])

    def runs(text):
        found = (text or "").lower().replace(",", "").replace("?!", "").split()
        return Counter(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else Counter()
    known = {i: runs(t) for i, t, _ in rows if i is not None}
    least = {i: i for i in known}
    for _ in range(10):
        for a, b in itertools.combinations(known, 2):
            if (known[a] & known[b]).total() >= 0.8 * max(1, (known[a] | known[b]).total()):
                least[a] = least[b] = min(least[a], least[b])
    docs = documents(spark, rows)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == least
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == sorted(set(least.values()))


def test_repeated_rows_of_a_class_leave_one(spark):
    text = " ".join(words(40, 60))
    rows = [(2, text, "s"), (2, text, "s"), (3, text, "s"), (4, "...", "s"), (4, "...", "s"),
            (5, None, "s"), (5, None, "s"), (None, " ".join(words(41, 60)), "s")]
    for part, ids in ((rows, [2, 4, 4, 5, 5]), (rows[1:4], [2, 4])):
        kept = near_duplicates.keep_one_of_each(documents(spark, part)).collect()
        assert sorted(r.doc_id for r in kept if r.doc_id is not None) == ids


def test_passages_are_found_and_cut(spark):
    passage = words(50, 80)
    changed = [*passage[:40], "other", *passage[41:]]
    texts = [words(60 + i, 100) for i in range(5)]
    rows = [(1, " ".join(texts[0][:30] + passage + texts[0][30:]), "s"),
            (2, " ".join(texts[1][:70] + changed + texts[1][70:]), "s"),
            (3, " ".join(texts[2]), "s"), (4, " ".join(texts[3] + passage[:30]), "s"),
            (5, None, "s"), (6, "", "s"), (None, "short", "s")]
    docs = documents(spark, rows)
    found = passages.find_passages(docs).collect()
    assert [{r.doc_id, r.other_id} for r in found] == [{1, 2}]
    assert found[0].n_words == 80 and found[0].similarity == pytest.approx(79 / 80)
    text = dict((i, t) for i, t, _ in rows)[found[0].doc_id]
    assert text[found[0].start:found[0].end].split() == (passage if found[0].doc_id == 1 else changed)
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs).collect()}
    whole = {i: t for i, t, _ in rows}
    own = found[0].doc_id
    assert {i for i in whole if cut[i] != whole[i]} == {own}
    assert cut[own].split() == texts[own - 1]


def test_passage_is_found_beside_short_quotes_of_it(spark):
    passage = words(70, 60)
    quotes = [passage[:35], passage[25:]]
    for turn in range(3):  # the order of documents depends on their texts
        parts = [*quotes, passage, passage]
        rows = [(i, " ".join(words(100 * turn + 80 + i, 60) + part + words(100 * turn + 90 + i, 60)), "s")
                for i, part in enumerate(parts)]
        found = passages.find_passages(documents(spark, rows)).collect()
        assert [{r.doc_id, r.other_id} for r in found] == [{2, 3}]
        assert found[0].n_words == 60


def test_each_copy_of_a_passage_is_found(spark):
    passage = words(71, 70)
    rows = []
    for pair in range(6):  # the order of documents depends on their texts
        own = [f"{w}{pair}" for w in passage]
        parts = [words(1000 + 10 * pair + i, 60) for i in range(5)]
        rows += [(2 * pair, " ".join(parts[0] + own + parts[1]), "s"),
                 (2 * pair + 1, " ".join(parts[2] + own + parts[3] + own + parts[4]), "s")]
    found = Counter((r.doc_id, r.n_words) for r in passages.find_passages(documents(spark, rows)).collect())
    assert len(found) == 6 and {n for _, n in found} == {70}
    assert any(i % 2 for i, _ in found)
    assert all(count == 1 + i % 2 for (i, _), count in found.items())


def test_passages_with_changes_near_their_ends_are_found(spark):
    rows = []
    for i in range(48):
        passage, outside = words(2000 + i, 52), [words(3000 + 4 * i + k, 60) for k in range(4)]
        changed = [*passage[:i + 2], f"added{i}", *passage[i + 2:]]
        if i % 4 == 0:
            changed[2] = changed[-3] = f"other{i}"
        rows += [(2 * i, " ".join(outside[0] + passage + outside[1]), "s"),
                 (2 * i + 1, " ".join(outside[2] + changed + outside[3]), "s")]
    found = passages.find_passages(documents(spark, rows)).collect()
    assert sorted(r.doc_id // 2 for r in found) == list(range(48))
    assert all(r.doc_id // 2 == r.other_id // 2 and 50 <= r.n_words <= 54 for r in found)


def test_quality_and_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality IS NOT NULL")
    scored = quality.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in scored)
    found = language.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    found = found.filter("lang IS NOT NULL").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)


def test_language_code_length_by_hand():
    model = language.LanguageModel({"x": ["ab"], "y": ["zz"]}, order=0)
    # x has seen a and b once each: a new byte costs an escape of 1 bit and 8 bits.
    assert model.code_lengths(["ab", "aq", ""])[:, 0].tolist() == [4.0, 11.0, 0.0]
    assert model.predict(["ab", "z", "12", "", "½ ² ①"])[0] == ["x", "y", "und", "und", "und"]


def test_scores_of_odd_rows(spark):
    docs = documents(spark, [(1, None, "s"), (2, "", "s"), (None, "x", "s")])
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 0)], "doc_id bigint, quality int")
    assert quality.fit_quality(docs, labels) is None
    assert quality.keep_good(docs, labels).count() == 3
    rows = docs.select(language.predicted_language(F.col("text"), language.fit_languages(docs)).alias("p")).collect()
    assert {(r.p.lang, r.p.score) for r in rows} == {("und", 0.0)}


def test_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    for result in (mixing.mix_sources(docs), near_duplicates.near_duplicate_classes(docs),
                   near_duplicates.keep_one_of_each(docs), passages.find_passages(docs),
                   passages.cut_passages(docs), subwords.encode_texts(docs, subwords.read_model(), "doc_id")):
        assert result.count() == 0
    token_files.write_token_files(docs, token_files.read_definition(), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
