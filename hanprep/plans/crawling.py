"""What a crawl should fetch next, and what changed since the one before.

Both jobs work on stored pages: listing pages and saved lists name companies,
and profile pages tell which of them have been fetched, and how well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.text import strip_text
from hanprep.operators.extract import extract_cards as extract_page_cards
from hanprep.operators.ordering import number_rows
from hanprep.plans.companies import (
    CARD_ANCHOR, CARD_SELECTOR, NEXT_LINK, cut_pagination, explode_cards, kept_links, listing_cards,
    validate_pages,
)
from hanprep.session import materialize, spread
from hanprep.sources.tables import LISTING_PAGES, PROFILE_PAGES, SAVED_LINKS, read_table

_AGE = ["fetched_at", "page_id"]


# ---------------------------------------------------------------- what to fetch next


def fetch_queue(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The linked urls without a usable latest page, and how often each failed.

    ``links`` has a ``url`` column, in which repeats, nulls and outer white space
    don't matter; ``pages`` are profile pages.  ``reason`` is 'new' for a url
    without a page, else why its latest page is unusable; ``failures`` counts
    the pages since its last usable one.  Only a page's times and outcome are
    shuffled, never its body.
    """
    wanted = links.select(strip_text("url").alias("url")).filter("url != ''").distinct()
    checked = materialize(validate_pages(pages).select("url", *_AGE, "http_status", "usable", "reason"))
    latest = checked.groupBy("url").agg(
        F.max_by(F.struct("http_status", "fetched_at", "reason"), F.struct(*_AGE)).alias("latest"),
        F.max(F.when(F.col("usable"), F.struct(*_AGE))).alias("good"))
    unusable = latest.filter("latest.reason IS NOT NULL")
    failures = (checked.join(unusable.select("url", "good"), "url")
                .filter(F.col("good").isNull() | (F.struct(*_AGE) > F.col("good")))
                .groupBy("url").agg(F.count(F.lit(1)).alias("failures")))
    known = latest.join(failures, "url", "left")
    return (wanted.join(known, "url", "left").filter("latest IS NULL OR latest.reason IS NOT NULL")
            .select("url", F.coalesce("latest.reason", F.lit("new")).alias("reason"),
                    F.col("latest.http_status").alias("last_status"),
                    F.col("latest.fetched_at").alias("last_fetched_at"),
                    F.coalesce("failures", F.lit(0)).alias("failures")))


def profile_fetch_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company pages that listings or saved lists link to and that the next crawl must fetch."""
    listed = explode_cards(listing_cards(spread(read_table(spark, base_dir, LISTING_PAGES))))
    links = listed.select("url").union(read_table(spark, base_dir, SAVED_LINKS).select("url"))
    return fetch_queue(links, spread(read_table(spark, base_dir, PROFILE_PAGES)))


# ---------------------------------------------------------------- changes between crawls


def search_url(url: Column) -> Column:
    """A listing url without its page number, the query parameter ``p``."""
    parts = F.filter(F.split(F.regexp_extract(url, r"\?(.*)", 1), "&"),
                     lambda part: (part != "") & (part != "p") & ~part.startswith("p="))
    return F.concat_ws("?", F.substring_index(url, "?", 1),
                       F.when(F.size(parts) > 0, F.array_join(parts, "&")))


def _crawls_in_order(marked: DataFrame) -> DataFrame:
    """Complete crawls with the crawl of the same search before them.

    A crawl is complete if a page with a body stopped it.
    """
    stopped = F.col("stop_reason").isNotNull()
    crawls = (marked.groupBy("crawl_id")
              .agg(F.min_by(F.struct("url", "fetched_at"), "page_seq").alias("first"),
                   F.min_by("has_body", F.when(stopped, F.col("page_seq"))).alias("complete"))
              .filter("complete")
              .select("crawl_id", F.col("first.fetched_at").alias("started"),
                      search_url(F.col("first.url")).alias("search")))
    numbered = number_rows(crawls, ["search"], ["started", "crawl_id"])
    before = numbered.select("search", (F.col("seq") + 1).alias("seq"),
                             F.col("crawl_id").alias("previous_crawl_id"))
    return numbered.join(before, ["search", "seq"], "left").select("crawl_id", "previous_crawl_id")


def changed_companies(pages: DataFrame) -> DataFrame:
    """Companies that only one of two successive crawls of a search lists.

    ``change`` is 'added' or 'removed'.  ``name`` is the first one that the
    crawl with the company shows.  A search's first crawl adds everything.
    """
    cards = extract_page_cards(pages.withColumn("has_body", F.col("html").isNotNull()), CARD_SELECTOR,
                               CARD_ANCHOR, NEXT_LINK, keep=["crawl_id", "page_no", "fetched_at", "url", "has_body"])
    marked = materialize(cut_pagination(cards))
    crawls = materialize(_crawls_in_order(marked))
    companies = (kept_links(marked).groupBy("crawl_id", "url")
                 .agg(F.min_by("name", F.struct("page_seq", "card_no")).alias("name")))
    here = companies.join(crawls, "crawl_id")
    before = companies.withColumnRenamed("crawl_id", "previous_crawl_id").join(crawls, "previous_crawl_id")
    both = (here.withColumn("change", F.lit("added"))
            .unionByName(before.withColumn("change", F.lit("removed"))))
    return (both.groupBy("crawl_id", "previous_crawl_id", "url")
            .agg(F.count(F.lit(1)).alias("lists"), F.first("change").alias("change"),
                 F.first("name").alias("name"))
            .filter("lists = 1").select("crawl_id", "previous_crawl_id", "url", "change", "name"))


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies that appeared in or disappeared from each listing since the crawl before."""
    return changed_companies(spread(read_table(spark, base_dir, LISTING_PAGES)))
