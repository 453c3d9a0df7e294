"""Link lists from streamed listing pages equal those of the whole table at every point."""

import pandas as pd

from hanprep.plans import companies
from hanprep.plans.companies import link_list, listing_cards
from hanprep.streaming.listings import company_links_stream, links_table
from tests.conftest import rows_of


def test_links_are_current_after_every_arrival(spark, sf001, tmp_path):
    pages = pd.read_parquet(f"{sf001}/listing_pages.parquet").sample(frac=1, random_state=4)
    folder, work = tmp_path / "pages", str(tmp_path / "work")
    folder.mkdir()
    third = len(pages) // 3
    for name, part in [("", pages[:third]), ("-2", pages[third:2 * third]), ("-3", pages[2 * third:])]:
        part.to_parquet(folder / f"listing_pages{name}.parquet", index=False)
        now = rows_of(links_table(spark, str(folder), work, bytes_per_trigger=1))
        assert now == rows_of(link_list(listing_cards(spark.read.parquet(str(folder))))) and now
    assert rows_of(links_table(spark, str(folder), work)) == now  # restarted without new pages


def test_pages_stored_in_parts(spark, sf001, tmp_path):
    pages = pd.read_parquet(f"{sf001}/listing_pages.parquet")
    folder = tmp_path / "listing_pages.parquet"  # a table as Spark writes it
    folder.mkdir()
    for k in range(2):
        pages[k::2].to_parquet(folder / f"part-{k}.parquet", index=False)
    assert rows_of(company_links_stream(spark, str(tmp_path))) == rows_of(companies.company_links(spark, sf001))
