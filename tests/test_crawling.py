"""The fetch queue and the changes between crawls, against plain Python over whole tables."""

import datetime as dt

import pytest

from hanprep.plans import companies, crawling
from hanprep.sources.tables import read_table
from tests.conftest import rows_of

PAGE = "page_id long, url string, http_status int, fetched_at timestamp_ntz, html string"
LISTING = "crawl_id long, page_no int, url string, fetched_at timestamp_ntz, html string"
GOOD = '<div id="contents2"><div class="corp_info_baseinfo"></div></div>'


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_queue_equals_plain_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    pages = companies.validate_pages(read_table(spark, folder, "profile_pages")).drop("html").collect()
    links = [r.url for r in companies.append_listings(spark, folder).select("url").collect()]
    links += [r.url for r in read_table(spark, folder, "saved_links").select("url").collect()]
    expected = set()
    for url in {u.strip() for u in links if u and u.strip()}:
        own = sorted((p for p in pages if p.url == url), key=lambda p: (p.fetched_at, p.page_id))
        good = max((i for i, p in enumerate(own) if p.usable), default=-1)
        if not own:
            expected.add((url, "new", None, None, 0))
        elif good < len(own) - 1:
            expected.add((url, own[-1].reason, own[-1].http_status, own[-1].fetched_at, len(own) - 1 - good))
    found = crawling.profile_fetch_queue(spark, folder)
    assert rows_of(found) == sorted(expected, key=repr) and expected


def test_a_usable_page_ends_the_wait(spark):
    # made-up urls and pages
    pages = [(1, "a", 200, day(1), GOOD), (2, "a", 500, day(2), None), (3, "a", 200, day(2), "<p>"),
             (4, "b", 404, day(1), GOOD), (5, "b", 200, day(1), None), (6, "unlinked", 404, day(1), None)]
    links = spark.createDataFrame([(" a\n",), ("a",), ("b",), ("B",), (None,), ("　",)], "url string")

    def queue(rows):
        return rows_of(crawling.fetch_queue(links, spark.createDataFrame(rows, PAGE)))
    assert queue(pages) == [("B", "new", None, None, 0), ("a", "no_layout", 200, day(2), 2),
                            ("b", "null_html", 200, day(1), 2)]
    assert [r[0] for r in queue(pages + [(7, "a", 200, day(3), GOOD)])] == ["B", "b"]
    assert [r[1] for r in queue([])] == ["new"] * 3


def changes_in_order(cards: list, bodies: dict) -> set[tuple]:
    """The changes, found by walking through every crawl page by page."""
    crawls = {}
    for crawl in {c.crawl_id for c in cards}:
        seen, names, first = {}, set(), None
        for page in sorted((c for c in cards if c.crawl_id == crawl), key=lambda c: (c.fetched_at, c.page_no)):
            first = first or page
            for card in page.cards:
                seen.setdefault(card.url, card.name)
            now = {card.name for card in page.cards}
            if not page.has_next or now == names:
                url, has_body = bodies[crawl, page.page_no, page.fetched_at]
                if has_body:
                    base, _, query = bodies[crawl, first.page_no, first.fetched_at][0].partition("?")
                    search = (base, *[q for q in query.split("&") if q and q.split("=")[0] != "p"])
                    crawls.setdefault(search, []).append((first.fetched_at, crawl, seen))
                break
            names = now
    result = set()
    for search in crawls.values():
        before, last = None, {}
        for _, crawl, seen in sorted(search, key=lambda c: c[:2]):
            result |= {(crawl, before, u, "added", seen[u]) for u in seen.keys() - last.keys()}
            result |= {(crawl, before, u, "removed", last[u]) for u in last.keys() - seen.keys()}
            before, last = crawl, seen
    return result


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_changes_equal_a_walk_through_the_crawls(spark, request, scale):
    folder = request.getfixturevalue(scale)
    pages = read_table(spark, folder, "listing_pages")
    bodies = {(r.crawl_id, r.page_no, r.fetched_at): (r.url, r.html is not None) for r in pages.collect()}
    expected = changes_in_order(companies.extract_cards(spark, folder).collect(), bodies)
    assert rows_of(crawling.listing_changes(spark, folder)) == sorted(expected, key=repr)


def test_renamed_and_repeated_companies_are_no_change(spark):
    def page(*cards, more=False):  # a made-up listing page
        items = "".join(f'<li><div class="txt"><p class="name"><a href="/{u}">{n}</a></p></div></li>' for u, n in cards)
        onward = '<p><a class="ico next"></a></p>' if more else ""
        return f'<div id="contents2"><div class="corp_sch_result2"><ul>{items}</ul>{onward}</div></div>'
    url = "https://x.example/list?p={}&size=2"
    rows = [(1, 1, url.format(1), day(1), page(("a", "A"), ("b", "B"), ("a", "A2"))),
            (2, 1, url.format(1), day(2), page(("a", "New A"), more=True)),
            (2, 2, url.format(2), day(3), page(("c", ""), ("a", "A"))),
            (3, 1, url.format(1), day(4), None),                       # stopped by a page without a body
            (4, 1, url.format(1), day(5), page(("x", "X"), more=True)),  # never stopped
            (5, 1, "https://x.example/list?size=2", day(6), page(("c", "C"))),
            (6, 1, "https://x.example/list?size=3", day(6), page(("c", "C")))]
    found = rows_of(crawling.changed_companies(spark.createDataFrame(rows, LISTING)))
    at = "https://x.example/"
    assert found == sorted([(1, None, at + "a", "added", "A"), (1, None, at + "b", "added", "B"),
                            (2, 1, at + "b", "removed", "B"), (2, 1, at + "c", "added", ""),
                            (5, 2, at + "a", "removed", "New A"), (6, None, at + "c", "added", "C")], key=repr)
