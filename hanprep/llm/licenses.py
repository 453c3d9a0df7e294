"""Licences that texts name or quote, found by voting for diagonals.

Every pair of neighbouring words of a text is joined, by its hash, with the
places where the known phrases and notices hold the same pair.  A text's place
less the notice's place is a diagonal: the word at which the notice would
begin.  Each pair votes for a diagonal.  Votes within ``SHIFT`` words are put together,
so that a notice with a few inserted or missing words is found, and a span counts if
it holds at least ``LEAST_SHARE`` of the notice's pairs.  A phrase counts only
where all its words follow each other.

All of it runs on DataFrame functions.  Only pairs that occur in a notice are
shuffled, and the notices are a small table of known size.

Words are runs of ASCII letters and digits and of any characters beyond ASCII;
upper-case ASCII letters count as lower-case ones.

Defined cases: a null text has no words; a text without a match gets no labels
and a score of 0; rows with equal id and text get equal results, and rows with
one id and different texts are scanned apart, null ids too; texts are taken
whole, at any length that fits in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hanprep.sources.tables import read_table

# Names of licences, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences that grant or describe a licence, and the label each gives.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

SHIFT = 3
LEAST_SHARE = 0.8
# One other word in a short notice may name another licence, so these must be whole.
SHORT_PAIRS = 9
MOST_PAIRS = 63
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Pieces between separators: the words in order, and an empty piece at an open end."""
    # The Kelvin sign is the one further character whose lower-case form is an ASCII letter alone.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u24c0")))
    return F.split(lower, _OTHER)


def word_count(words: Column) -> Column:
    """Number of words among the pieces; only the first and the last can be empty."""
    first, last = F.get(words, F.lit(0)), F.get(words, F.size(words) - 1)
    return (F.size(words) - F.when(first == "", 1).otherwise(0)
            - F.when((last == "") & (F.size(words) > 1), 1).otherwise(0)).cast("long")


def notice_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each place of each notice: its pair of words and that pair's hash."""
    rows = []
    for number, (text, label, exact) in enumerate(
            [(t, l, True) for t, l in phrases.items()] + [(t, l, False) for t, l in notices.items()]):
        words = text.split()
        if not 2 <= len(words) <= MOST_PAIRS + 1:
            raise ValueError(f"a notice needs 2 to {MOST_PAIRS + 1} words: {text!r}")
        rows += [F.struct(*[F.lit(v).alias(k) for k, v in {
            "notice": number, "label": label, "exact": exact, "pairs": len(words) - 1,
            "at": at, "pair": " ".join(words[at:at + 2])}.items()]) for at in range(len(words) - 1)]
    return (spark.range(1).select(F.inline(F.array(*rows)))
            .withColumn("pair_hash", F.xxhash64("pair")))


def find_notices(docs: DataFrame, phrases: dict[str, str] | None = None,
                 notices: dict[str, str] | None = None) -> DataFrame:
    """Spans of ``docs`` (``doc_id``, ``text``) that hold a phrase or most of a notice's pairs.

    Returns ``doc_id``, ``text_hash``, ``label``, ``exact`` (whether it is a
    phrase), ``start`` (its first word, from 0), ``share`` (of the notice's
    pairs found there) and ``found`` (whether that is enough).
    """
    known = notice_pairs(docs.sparkSession, PHRASES if phrases is None else phrases,
                         NOTICES if notices is None else notices)
    pairs = F.zip_with("words", F.expr("slice(words, 2, size(words))"),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    # A text that opens with a separator has an empty piece before its first word.
    shift = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    places = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          text_words(F.col("text")).alias("words"))
              .select("doc_id", "text_hash", shift.alias("shift"), pairs.alias("word_pairs"))
              # Without "outer", Spark would make all pairs once more to see if there are any.
              .select("doc_id", "text_hash", "shift",
                      F.posexplode_outer("word_pairs").alias("place", "word_pair"))
              .withColumn("word_hash", F.xxhash64("word_pair")))
    # The notices are a list in memory already, so they can be sent to every task.
    votes = places.join(F.broadcast(known), (F.col("word_hash") == F.col("pair_hash"))
                        & (F.col("word_pair") == F.col("pair")))
    span = ["doc_id", "text_hash", "notice", "label", "exact", "pairs"]
    diagonals = (votes.groupBy(*span, (F.col("place") - F.col("shift") - F.col("at")).alias("start"))
                 .agg(F.expr("bit_or(shiftleft(1L, at))").alias("held")))
    near = (Window.partitionBy("doc_id", "text_hash", "notice").orderBy("start")
            .rangeBetween(-SHIFT, SHIFT))
    held = F.when(F.col("exact"), F.col("held")).otherwise(F.bit_or("held").over(near))
    least = F.when(F.col("exact") | (F.col("pairs") <= SHORT_PAIRS), 1.0).otherwise(LEAST_SHARE)
    return (diagonals.withColumn("share", F.bit_count(held) / F.col("pairs"))
            .select("doc_id", "text_hash", "label", "exact", "start", "share",
                    (F.col("share") >= least).alias("found")))


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Labels and places of the licences in each text; one row for each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases alone; ``score`` is the largest share of a phrase or notice found at one place.
    """
    phrase = F.col("found") & F.col("exact")
    hits = (find_notices(docs).groupBy("doc_id", "text_hash")
            .agg(F.count_if(phrase).alias("n_base"),
                 F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
                 _labels(phrase).alias("base_labels"), _labels(F.col("found")).alias("labels"),
                 F.max("share").alias("score"))
            .withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"}))
    sizes = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         text_words(F.col("text")).alias("words"))
             .select("doc_id", "text_hash", word_count(F.col("words")).alias("n_words")))
    return (sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                       & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every stored document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
