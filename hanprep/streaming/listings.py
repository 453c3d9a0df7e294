"""Link lists of crawls whose listing pages are still arriving.

A late page can take a place between earlier ones, move the page at which its
crawl stopped, and so withdraw links.  Each batch therefore stores the cards of its pages, and
works out anew the links of those crawls alone that got pages.  A crawl's links are
those of the last batch that touched it.  Batches are stored in folders of their own, which a
replay after a stop writes again, so no page is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.plans.companies import link_list, listing_cards
from hanprep.session import scratch_path, spread
from hanprep.sources.tables import LISTING_PAGES
from hanprep.streaming.call_log import read_log_stream


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*")


def follow_links(pages: DataFrame, work: str, checkpoint: str) -> None:
    """Take in all pages that a stream of listing pages has, then stop; restartable."""
    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(rows: DataFrame, table: str) -> DataFrame:
            path = f"{work}/{table}/batch={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)
        cards = store(listing_cards(spread(batch)), "cards")
        touched = store(cards.select("crawl_id").distinct(), "crawls")
        all_cards = _stored(spark, f"{work}/cards").drop("batch")
        store(link_list(all_cards.join(touched, "crawl_id", "left_semi")), "links")
    (pages.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_links(spark: SparkSession, work: str) -> DataFrame:
    """The link list of every crawl, as of the pages taken in so far."""
    last = _stored(spark, f"{work}/crawls").groupBy("crawl_id").agg(F.max("batch").alias("batch"))
    return _stored(spark, f"{work}/links").join(last, ["crawl_id", "batch"]).drop("batch")


def links_table(spark: SparkSession, folder: str, work: str, bytes_per_trigger: int = 8 * 2**30) -> DataFrame:
    follow_links(read_log_stream(spark, folder, LISTING_PAGES, bytes_per_trigger), work, f"{work}/_checkpoint")
    return current_links(spark, work)


def company_links_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crawl's company links, kept current from listing pages read as a stream."""
    return links_table(spark, base_dir, scratch_path(spark, "links-stream"))
