"""Access to the stored input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUESTION_BANK = "question_bank"
GENERATION_CALLS = "generation_calls"
LISTING_PAGES = "listing_pages"
PROFILE_PAGES = "profile_pages"
SAVED_LINKS = "saved_links"
RESUME_PAGES = "resume_pages"
RESUME_REPLIES = "resume_replies"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
