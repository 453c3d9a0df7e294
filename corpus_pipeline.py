"""Turn raw documents into token ids for training.

Each stage works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.mixing import mix_sources
from hanprep.llm.near_duplicates import keep_one_of_each
from hanprep.llm.passages import cut_passages
from hanprep.llm.quality import keep_good
from hanprep.llm.subwords import encode_texts, read_model
from hanprep.session import drop_scratch, scratch_path
from hanprep.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text resembles those labelled as poor."""
    return keep_good(docs, read_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that another document keeps."""
    return cut_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents until sources have their target shares."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode texts; ``restored`` tells whether the ids decode to the same text."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select("doc_id", "source", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return (encode_texts(rows, read_model(), "doc_id", "source", "text_hash")
            .select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                    (F.xxhash64("decoded") == F.col("text_hash")).alias("restored")))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", balance_sources),
    ("subword encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the stored documents, storing the result of each."""
    docs, last = read_table(spark, base_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            drop_scratch(spark, last)
        last = path
    return docs
