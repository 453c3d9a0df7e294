"""HTML extraction and the company jobs.

Hand-written pages cover the layout's odd cases; on the stored pages the
parser is cross-checked against regular expressions and the crawl-stopping
rule against a sequential Python model of the crawl.
"""

import html as htmllib
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hanprep.operators.html import parse_html, select, select_one
from hanprep.plans import companies as c
from hanprep.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, rows_of

# A made-up profile page: keywords with blanks, a logo without src, a table without tbody.
PAGE = """<html><body><div id="contents2">
<div class="corp_top"><div class="corp_info_top"><div class="inner"><div class="info">
<div class="logo"><img alt="no src"></div>
<div class="txt"><p><span>Name</span><span> IT/웹/통신 &amp; more </span></p>
<div class="link"><a href="/home">홈</a></div></div></div></div></div></div>
<div class="corp_info_baseinfo"><div class="corp_info_base1">
<div class="item type1"><div><p>중소기업</p></div></div></div>
<div class="corp_info_base2"><p><span> a </span><span>　</span><span>b</span></p>
<div><div class="btns"><p><a>1만원</a></p><p><a>2만원</a></p></div>
<div class="tbl"><table><tr><td>1</td></tr><tr><td>2</td></tr><tr><td>3</td></tr>
<tr><th>주소</th><td>
 경기 성남시 분당구 1 </td></tr></table></div></div></div></div>
<div class="sub"><div><div class="corp_info_introduce"><div><p>intro<p>second"""


def test_profile_fields_on_odd_page(spark):
    pages = spark.createDataFrame([(1, "https://x.example.com/Comp/CompSummary/007", PAGE),
                                   (2, "https://x.example.com/Comp/CompSummary/8", None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.asDict() for r in
           c.profile_fields(pages, c.PROFILE_COLUMNS, ["page_id"]).collect()}
    one = got[1]
    assert one["keywords"] == "a, b"
    assert one["logo_url"] is None
    assert one["homepage"] == "https://x.example.com/home"
    assert one["category"] == "IT/웹/통신 & more"
    assert one["address"] == "경기 성남시 분당구 1"
    assert one["entry_salary"] == "1만원" and one["average_salary"] == "2만원"
    assert one["company_type"] == "중소기업"
    assert one["employees"] == ""
    assert one["business_summary"] == "intro"
    assert all(v in ("", None) for k, v in got[2].items() if k != "page_id")


def test_selectors():
    doc = parse_html("<ul><li>a<li><p>b<div>c</div></ul><script>x = '</p>'</script>")
    assert [e.text() for e in select(doc, "ul > li")] == ["a", "bc"]
    assert select_one(doc, "li:nth-child(2) > div").text() == "c"
    assert select_one(doc, "li > p").text() == "b"
    assert select_one(doc, "ul p div") is None


def _regex_category(markup):
    m = re.search(r'<div class="txt"><p><span>[^<]*</span><span>([^<]*)</span>', markup or "")
    return htmllib.unescape(m.group(1)).strip() if m else ""


def _regex_keywords(markup):
    m = re.search(r'<div class="corp_info_base2"><p>(.*?)</p>', markup or "", re.S)
    if not m:
        return []
    items = [htmllib.unescape(x).strip() for x in re.findall(r"<span>(.*?)</span>", m.group(1), re.S)]
    return [x for x in items if x]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_pages_agree_with_regular_expressions(spark, scale):
    sf001 = data_dir(scale)
    pdf = pd.read_parquet(f"{sf001}/profile_pages.parquet")
    want = {row.page_id: (_regex_category(row.html), _regex_keywords(row.html))
            for row in pdf.itertuples()}
    text = {r.page_id: r.category for r in c.extract_text(spark, sf001).collect()}
    items = {r.page_id: list(r.keyword_items) for r in c.extract_all(spark, sf001).collect()}
    assert set(text) == set(want)
    assert {k: (text[k], items[k]) for k in want} == want


def _sequential_crawl(pages):
    """The crawl loop: collect cards, stop on no next link or a repeated name set."""
    out = []
    for crawl_id, g in pages.groupby("crawl_id"):
        prev = set()
        for seq, row in enumerate(g.sort_values(["fetched_at", "page_no"]).itertuples(), 1):
            names = {card["name"] for card in row.cards}
            for n, card in enumerate(row.cards, 1):
                out.append((crawl_id, seq, n, card["name"], card["url"]))
            if not row.has_next or names == prev:
                break
            prev = names
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_links_follow_the_crawl(spark, scale):
    sf001 = data_dir(scale)
    cards = c.extract_cards(spark, sf001).toPandas()
    assert rows_of(c.company_links(spark, sf001)) == _sequential_crawl(cards)


def test_crawl_stops_on_repeat_and_keeps_the_page(spark):
    def page(names, nxt=True):
        items = "".join(f'<li><div class="txt"><p class="name"><a href="/c/{n}">{n}</a></p></div></li>'
                        for n in names)
        link = '<a class="ico next" href="?p=2">next</a>' if nxt else ""
        return (f'<div id="contents2"><div class="corp_sch_result2"><ul>{items}</ul>'
                f'<p>{link}</p></div></div>')
    rows = [(1, 1, "2026-01-01 00:00:01", page(["A", "B"])),
            (1, 2, "2026-01-01 00:00:02", page(["B", "A"])),
            (1, 3, "2026-01-01 00:00:03", page(["C"])),
            (2, 1, "2026-01-01 00:00:01", page(["A"])),
            (2, 2, "2026-01-01 00:00:02", page(["B"])),
            (2, 3, "2026-01-01 00:00:03", page(["A"], nxt=False)),
            (3, 1, "2026-01-01 00:00:01", page([]))]
    pages = spark.createDataFrame(rows, "crawl_id long, page_no int, fetched_at string, html string") \
        .selectExpr("crawl_id", "page_no", "cast(fetched_at as timestamp_ntz) as fetched_at",
                    "'https://x.example.com/s' as url", "html")
    cards = c.listing_cards(pages)
    summary = {r.crawl_id: (r.kept_pages, r.stop_reason, r.links)
               for r in c.crawl_stats(cards).collect()}
    assert summary == {1: (2, "same_names", 4), 2: (3, "no_next", 3), 3: (1, "same_names", 0)}
    dropped = c.link_list(cards, keep_repeat=False)
    assert dropped.filter("crawl_id = 1").count() == 2


def _cards(spark):
    # made-up listing pages of one crawl; the second repeats a card
    return spark.createDataFrame([
        (1, 1, "2026-03-02 10:00:00", [("나", "/2"), ("가", "/1")], True),
        (1, 2, "2026-03-02 10:01:00", [("가", "/1"), ("가", "/1"), ("다", "/3")], True),
        (1, 3, "2026-03-02 10:02:00", [], False)],
        "crawl_id long, page_no int, fetched_at string, "
        "cards array<struct<name:string,url:string>>, has_next boolean")


def test_names_and_cards_of_listing_pages(spark):
    cards = _cards(spark)
    assert {r.page_no: r.names for r in c.name_sets(cards).collect()} == {
        1: ["가", "나"], 2: ["가", "다"], 3: []}
    listed = c.append_listing_tables(c.explode_cards(cards), c.explode_cards(cards))
    once = [(1, 1, "나", "/2"), (1, 2, "가", "/1"), (2, 1, "가", "/1"), (2, 2, "가", "/1"), (2, 3, "다", "/3")]
    got = sorted(tuple(r) for r in listed.select("page_no", "card_no", "name", "url").collect())
    assert got == sorted(once * 2)
    first = {r.name: (r.first_seq, r.first_card) for r in c.distinct_links(c.link_list(cards)).collect()}
    assert first == {"나": (1, 1), "가": (1, 2), "다": (2, 3)}


def test_each_page_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def parse(has_next):
        parsed.add(1)
        return has_next

    c.crawl_stats(_cards(spark).withColumn("has_next", parse("has_next"))).collect()
    assert parsed.value == 3


def test_facets_and_coverage_of_profiles(spark):
    # made-up profiles
    profiles = spark.createDataFrame([
        ("1", "IT/웹/통신", " 경기 성남시 분당구", "대기업"), ("2", "IT/웹/통신", "경기 성남시", "벤처기업"),
        ("3", "IT/웹/통신", "서울 강남구", "대기업"), ("4", None, "경기 성남시", "대기업"),
        ("5", "IT/웹/통신", "", "중소기업")],
        "company_code string, category string, address string, company_type string")
    assert [r.company_code for r in c.filter_facets(profiles).collect()] == ["1"]
    counts = {(r.category, r.province): r.companies for r in c.facet_counts(profiles).collect()}
    assert counts[("IT/웹/통신", "경기")] == 2 and counts[("IT/웹/통신", "서울")] == 1
    assert counts[(None, "경기")] == 1
    others = [F.lit("x").alias(n) for n in c.PROFILE_COLUMNS if n not in profiles.columns]
    coverage = {r.field: (r.pages, r.filled, r.share)
                for r in c.field_coverage(profiles.select("*", *others)).collect()}
    assert coverage["category"] == (5, 4, 0.8) and coverage["address"] == (5, 4, 0.8)
    assert coverage["homepage"] == (5, 5, 1.0)


def test_validated_pages_are_stored_apart(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "profile_pages")
    stored = c.write_validated_pages(pages, str(tmp_path / "pages"))
    assert rows_of(stored.select("page_id", "html")) == rows_of(pages.select("page_id", "html"))
    assert spark.read.parquet(str(tmp_path / "pages/usable=true")).count() == stored.filter("usable").count()


def test_current_page_is_latest_success(spark, sf001, duck_sf001):
    got = {r.company_code: r.page_id for r in c.profile_upsert(spark, sf001).collect()}
    want = dict(duck_sf001.execute(
        "SELECT regexp_extract(url, '[^/]+$'), arg_max(page_id, (fetched_at, page_id)) "
        "FROM profile_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY 1").fetchall())
    assert got == want


def test_details_reject_reasons(spark, sf001, duck_sf001):
    links = read_table(spark, sf001, "saved_links")
    good, rejected = c.link_profiles(links, read_table(spark, sf001, "profile_pages"))
    assert good.count() + rejected.count() == links.count()
    want = duck_sf001.execute(
        "SELECT count(*) FROM saved_links l WHERE EXISTS (SELECT 1 FROM profile_pages p "
        "WHERE p.url = trim(l.url) AND p.http_status = 200 AND p.html IS NOT NULL)").fetchall()[0][0]
    assert good.count() == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_brute_force(spark, scale):
    sf001 = data_dir(scale)
    pdf = c.profile_fields(
        c.successful(read_table(spark, sf001, "profile_pages"))
        .withColumn("company_code", c.company_code("url")),
        list(c.SUMMARY_FIELDS), ["company_code", "page_id", "fetched_at"]).toPandas()
    want = []
    for code, g in pdf.groupby("company_code"):
        g = g.sort_values(["fetched_at", "page_id"])
        prev, starts = None, []
        for row in g.itertuples():
            cur = tuple(getattr(row, f) for f in c.SUMMARY_FIELDS)
            if cur != prev:
                starts.append((row.fetched_at, cur))
            prev = cur
        for i, (t, cur) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.append((code, i + 1, t.to_pydatetime(), None if nxt is None else nxt.to_pydatetime(),
                         *cur))
    assert rows_of(c.profile_history(spark, sf001)) == sorted(want, key=repr)


def test_failed_extraction_rejects_only_that_row(spark):
    from hanprep.operators.extract import Field, extract_fields

    class Boom(Field):
        def read(self, root, page_url):
            if "boom" in root.text():
                raise ValueError("cannot read")
            return super().read(root, page_url)

    pages = spark.createDataFrame([(1, "u", "<p>ok</p>"), (2, "u", "<p>boom</p>")],
                                  "page_id long, url string, html string")
    out = {r.page_id: (r.p, r.err) for r in
           extract_fields(pages, [Boom("p", "p")], ["page_id"], error_col="err").collect()}
    assert out[1] == ("ok", None)
    assert out[2][0] == "" and out[2][1].startswith("ValueError")


@pytest.mark.parametrize("text,unit,value", [
    ("5,899만원", "원", 58_990_000), ("6,244억 원", "원", 624_400_000_000),
    ("1조 2,345억 원", "원", 1_234_500_000_000), ("12조 345억 원", "원", 12_034_500_000_000),
    ("57명", "명", 57), ("1,234명", "명", 1234), (" 300 원 ", "원", 300),
    ("9,9", "원", None), ("9,999만원</a", "원", None), ("", "원", None), ("만원", "원", None),
    ("12,34만원", "원", None), (None, "원", None),
])
def test_korean_amounts(spark, text, unit, value):
    from hanprep.functions.figures import korean_amount
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(korean_amount("t", unit)).first()[0] == value


def _parse_figure(text, unit):
    """A figure parsed by splitting on the unit words, for comparison."""
    body = text.replace(" ", "")
    if not body.endswith(unit):
        return None
    body = body[: -len(unit)]
    total = 0
    for word, value in (("조", 10**12), ("억", 10**8), ("만", 10**4)):
        if word in body:
            head, body = body.split(word, 1)
            if not head:
                return None
            total += _plain_number(head) * value if _plain_number(head) is not None else -10**30
    if body:
        n = _plain_number(body)
        total = total + n if n is not None else -10**30
    elif total == 0 and not any(w in text for w in "조억만"):
        return None
    return total if total >= 0 else None


def _plain_number(digits):
    groups = digits.split(",")
    if not all(g.isdigit() and g.isascii() for g in groups):
        return None
    if len(groups) > 1 and (len(groups[0]) > 3 or any(len(g) != 3 for g in groups[1:])):
        return None
    return int("".join(groups))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salary_figures_match_a_split_parser(spark, scale):
    sf001 = data_dir(scale)
    got = c.salary_figures(spark, sf001)
    profiles = {r.company_code: r for r in c.current_profiles(
        c._profiles(spark, sf001), [src for _, src, _ in c.FIGURE_FIELDS]).collect()}
    checked = 0
    for row in got.collect():
        source = profiles[row.company_code]
        for out, src, unit in c.FIGURE_FIELDS:
            text = getattr(source, src)
            want = _parse_figure(text, unit) if text else None
            assert getattr(row, out) == want, (text, unit)
            assert (src in row.unparsed) == (bool(text) and want is None)
            checked += want is not None
    assert checked > 0


def test_page_cut_inside_a_tag_drops_the_partial_tag():
    assert select_one(parse_html("<div><p><a>9,999만원</a"), "a").text() == "9,999만원"
    assert parse_html("<p>a < b and c<").text() == "a < b and c<"
    assert parse_html('<p>x<img src="/logo').text() == "x"


def test_company_code_is_the_last_path_segment(spark):
    df = spark.createDataFrame([("https://x.example.com/Comp/CompSummary/0012345",),
                                ("https://x.example.com/Comp/CompSummary/G0000007/?tab=1#top",)],
                               "url string")
    assert [r[0] for r in df.select(c.company_code("url")).collect()] == ["0012345", "G0000007"]


def test_page_validation_reasons(spark):
    pages = spark.createDataFrame([
        (1, "u", 404, "<p>gone</p>"), (2, "u", 200, None), (3, "u", 200, "<p>no layout</p>"),
        (4, "u", 200, '<div id="contents2"><div class="corp_info_baseinfo"></div></div>'),
        (5, "u", 500, None)], "page_id long, url string, http_status int, html string")
    got = {r.page_id: (r.usable, r.reason) for r in c.validate_pages(pages).collect()}
    assert got == {1: (False, "status"), 2: (False, "null_html"), 3: (False, "no_layout"),
                   4: (True, None), 5: (False, "status")}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_page_ages_in_any_time_zone(spark, odd, duck_odd, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(c.link_profile_freshness(spark, odd), duck_odd, c.PAGE_AGES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
