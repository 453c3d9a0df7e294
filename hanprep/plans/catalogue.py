"""The company table from stored listing and profile pages, in one job.

Listings name the companies and link to their profile pages.  A company may be
listed many times, by several crawls and under changing names; it stays one row,
with the name that was listed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.plans.companies import (
    PROFILE_COLUMNS, PROFILE_HEADERS, current_pages, cut_pagination, kept_links, listing_cards, profile_fields,
)
from hanprep.session import materialize, scratch_path, spread
from hanprep.sources.files import write_csv
from hanprep.sources.tables import LISTING_PAGES, PROFILE_PAGES, read_table


def listed_companies(links: DataFrame) -> DataFrame:
    """Each linked ``url`` once, with its latest name that isn't empty ('' if all are).

    ``links`` comes from ``kept_links`` with ``fetched_at``.
    """
    latest = F.when(F.col("name") != "", F.struct("fetched_at", "crawl_id", "page_seq", "card_no"))
    return (links.filter("url IS NOT NULL").groupBy("url")
            .agg(F.coalesce(F.max_by("name", latest), F.lit("")).alias("name")))


def catalogue(listings: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles of all listed companies, and the links without one.

    The second table has the ``reason``: no page of the url is stored
    ('no_page'), no fetch succeeded ('failed_page') or the page could not be
    read ('extract_error').  Only pages that a listing links to are parsed.
    """
    companies = materialize(listed_companies(
        kept_links(cut_pagination(listing_cards(listings)), "fetched_at")))
    linked = pages.join(companies.select("url"), "url", "left_semi")
    # A page may be stored twice; its copies are the same.
    profiles = materialize(
        profile_fields(current_pages(linked, "url"), PROFILE_COLUMNS, ["url", "page_id"],
                       error_col="error").dropDuplicates(["url"]))
    good = (companies.join(profiles.filter("error IS NULL"), "url")
            .select("url", "page_id", "name", *PROFILE_COLUMNS))
    stored = linked.select("url").distinct().withColumn("stored", F.lit(True))
    reason = (F.when(F.col("stored").isNull(), "no_page").when(F.col("error").isNull(), "failed_page")
              .otherwise("extract_error"))
    rejected = (companies.join(good.select("url"), "url", "left_anti").join(stored, "url", "left")
                .join(profiles.select("url", "error"), "url", "left")
                .select("url", "name", reason.alias("reason"), "error"))
    return good, rejected


def company_catalogue(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every listed company once, with its name and profile.

    Writes the profiles as CSV with Korean headers, and the rejected links,
    under ``output`` (default: a new folder in the shared checkpoint folder).
    """
    good, rejected = catalogue(spread(read_table(spark, base_dir, LISTING_PAGES)),
                               spread(read_table(spark, base_dir, PROFILE_PAGES)))
    root = output or scratch_path(spark, "catalogue")
    write_csv(good.orderBy("url").select("name", *PROFILE_COLUMNS), f"{root}/profiles", PROFILE_HEADERS)
    write_csv(rejected.orderBy("url"), f"{root}/rejected")
    return good
