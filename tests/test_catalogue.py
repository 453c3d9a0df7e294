"""The company table against a plain version over the link list and the current pages."""

import pytest

from hanprep.plans import catalogue, companies
from hanprep.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_every_listed_company_is_one_row(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    listings, pages = (read_table(spark, folder, t) for t in ("listing_pages", "profile_pages"))
    good = catalogue.company_catalogue(spark, folder, str(tmp_path / "out"))

    links = companies.kept_links(companies.cut_pagination(companies.listing_cards(listings)), "fetched_at")
    names = {}
    for r in sorted(links.filter("url IS NOT NULL").collect(),
                    key=lambda r: (r.fetched_at, r.crawl_id, r.page_seq, r.card_no)):
        names[r.url] = r.name or names.get(r.url, "")
    fetched, current = set(), {}
    for r in sorted(pages.collect(), key=lambda r: (r.fetched_at, r.page_id)):
        fetched.add(r.url)
        if r.http_status == 200 and r.html is not None:
            current[r.url] = r.page_id
    assert sorted((r.url, r.page_id, r.name) for r in good.collect()) == sorted(
        (url, current[url], name) for url, name in names.items() if url in current)

    known = {r.page_id: r for r in companies.profile_fields(
        pages, companies.PROFILE_COLUMNS, ["page_id"]).collect()}
    assert all(r[c] == known[r.page_id][c] for r in good.collect() for c in companies.PROFILE_COLUMNS)
    rejected = spark.read.option("header", True).csv(f"{tmp_path}/out/rejected")
    assert {r.url: r.reason for r in rejected.collect()} == {
        url: "failed_page" if url in fetched else "no_page" for url in names if url not in current}


def test_latest_name_that_is_not_empty_wins(spark):
    # Made-up links: crawl, page, card, fetch time, name, url.
    links = spark.createDataFrame(
        [(1, 1, 1, 5, "Old", "u"), (1, 1, 2, 5, "Older card wins a tie", "u"), (2, 1, 1, 9, "", "u"),
         (1, 1, 3, 5, "", "v"), (1, 1, 4, 5, "No link", None), (1, 1, 5, 5, "Case", "U")],
        "crawl_id long, page_seq int, card_no int, fetched_at long, name string, url string")
    found = {r.url: r.name for r in catalogue.listed_companies(links).collect()}
    assert found == {"u": "Older card wins a tie", "v": "", "U": "Case"}
