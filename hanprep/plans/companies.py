"""Company link lists and profiles from stored listing and profile pages.

Listing pages hold up to ten result cards and a next-page link.  A crawl
stopped at the first page without a next link, or whose set of card names
equals the previous page's (the first page is compared with the empty set);
the stopping page's cards were still collected, so the last page of a crawl
that was served again appears twice in the link list.

Profile pages hold twelve fields of a company.  A company (the last path
segment of the page URL) is often fetched several times; its current page is
the latest successful fetch (status 200 with a body), ties going to the higher
``page_id``.  The winner is chosen by a ``max_by`` aggregation over narrow
columns, which combines map-side, so a company fetched very often does not
overload a task; page bodies are joined to the winners afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.figures import korean_amount
from hanprep.functions.text import first_token, join_nonblank, strip_text
from hanprep.operators.asof import latest_event
from hanprep.operators.extract import Field, extract_cards as extract_page_cards, extract_fields
from hanprep.operators.ordering import number_rows
from hanprep.session import materialize, scratch_path, spread
from hanprep.sources.files import write_csv
from hanprep.sources.keyed import upsert
from hanprep.sources.tables import LISTING_PAGES, PROFILE_PAGES, SAVED_LINKS, read_table

# Selectors of the search-result listing layout.
CARD_SELECTOR = "#contents2 > div.corp_sch_result2 > ul > li"
CARD_ANCHOR = "div.txt > p.name > a"
NEXT_LINK = "#contents2 > div.corp_sch_result2 > p > a.ico.next"

# Selector prefixes of the profile layout.
TOP = "#contents2 > div:nth-child(1) > div.corp_info_top > div > div.info"
BASE1 = "#contents2 > div.corp_info_baseinfo > div.corp_info_base1"
BASE2 = "#contents2 > div.corp_info_baseinfo > div.corp_info_base2"
LAYOUT = "#contents2 > div.corp_info_baseinfo"

# The twelve profile fields read from a page, in output order.
PROFILE_FIELDS = (
    Field("keywords", f"{BASE2} > p > span", "texts"),
    Field("logo_url", f"{TOP} > div.logo > img", "attr", "src", absolute=True),
    Field("category", f"{TOP} > div.txt > p > span:nth-child(2)"),
    Field("entry_salary", f"{BASE2} > div > div.btns > p:nth-child(1) > a"),
    Field("average_salary", f"{BASE2} > div > div.btns > p:nth-child(2) > a"),
    Field("address", f"{BASE2} > div > div.tbl > table > tbody > tr:nth-child(4) > td"),
    Field("employees", f"{BASE1} > div.item.type2 > div > div > p.t1"),
    Field("homepage", f"{TOP} > div.txt > div > a", "attr", "href", absolute=True),
    Field("company_type", f"{BASE1} > div.item.type1 > div > p"),
    Field("revenue_separate", f"{BASE1} > div.item.type3 > div:nth-child(2) > div > p.t1"),
    Field("revenue_consolidated", f"{BASE1} > div.item.type3 > div:nth-child(3) > div > p.t1"),
    Field("business_summary",
          "#contents2 > div:nth-child(3) > div:nth-child(1) > div.corp_info_introduce > div > p"),
)
PROFILE_COLUMNS = [f.name for f in PROFILE_FIELDS]
_FIELD = {f.name: f for f in PROFILE_FIELDS}
# Output headers of the profile CSV, in order, with the link list's name first.
PROFILE_HEADERS = ["기업명", "키워드", "로고", "카테고리", "신입연봉", "평균연봉", "주소", "사원수",
                   "홈페이지", "기업형태", "매출액_별도", "매출액_연결", "사업현황"]
LINK_HEADERS = ["기업명", "링크"]
SUMMARY_FIELDS = ("category", "company_type", "employees", "address")

# Default facets of the company search: industry, region prefix, size classes.
DEFAULT_FACETS = {
    "category": ["IT/웹/통신"],
    "address_prefix": ["경기 성남시"],
    "company_type": ["대기업", "중견기업", "중소기업"],
}


# ---------------------------------------------------------------- listing pages


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, LISTING_PAGES))


def listing_cards(pages: DataFrame) -> DataFrame:
    """Per listing page: its cards (name, url) and whether it links onward."""
    return extract_page_cards(pages, CARD_SELECTOR, CARD_ANCHOR, NEXT_LINK,
                              keep=["crawl_id", "page_no", "fetched_at"])


def extract_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards and next-link flag of every stored listing page."""
    return listing_cards(_listing(spark, base_dir))


def name_sets(cards: DataFrame) -> DataFrame:
    return cards.select("crawl_id", "page_no", "fetched_at",
                        F.array_sort(F.array_distinct(F.col("cards.name"))).alias("names"))


def page_name_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted distinct card names of every stored listing page."""
    return name_sets(listing_cards(_listing(spark, base_dir)))


def explode_cards(cards: DataFrame) -> DataFrame:
    return cards.select("crawl_id", "page_no", "fetched_at",
                        F.posexplode("cards").alias("pos", "card")).select(
        "crawl_id", "page_no", "fetched_at", (F.col("pos") + 1).cast("int").alias("card_no"),
        F.col("card.name").alias("name"), F.col("card.url").alias("url"))


def append_listing_tables(*tables: DataFrame) -> DataFrame:
    """Accumulate card tables of several listings, repeats kept (UNION ALL)."""
    if not tables:
        raise ValueError("at least one table is needed")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def append_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cards of all stored listing pages, repeats kept."""
    return explode_cards(listing_cards(_listing(spark, base_dir)))


def cut_pagination(cards: DataFrame, keep_repeat: bool = True) -> DataFrame:
    """Mark the pages each crawl collected before it stopped.

    Adds ``page_seq`` (position in fetch order), ``stop_reason`` of the page
    ('no_next', 'same_names' or null) and ``kept``.  With ``keep_repeat`` off,
    a stopping page whose names equal the previous page's is not kept.

    No step holds a whole crawl in one task: pages are numbered with
    range partitions, each page meets its predecessor in an equi-join on
    (crawl, position - 1), and the first stop of each crawl is a partial
    aggregation joined back.
    """
    # stored first: numbering reads its input twice, and pages are parsed once
    named = materialize(cards.withColumn(
        "_names", F.array_sort(F.array_distinct(F.col("cards.name")))))
    pages = (number_rows(named, ["crawl_id"], ["fetched_at", "page_no"], seq_col="page_seq")
             .withColumn("page_seq", F.col("page_seq").cast("int")))
    previous = pages.select("crawl_id", (F.col("page_seq") + 1).alias("page_seq"),
                            F.col("_names").alias("_prev"))
    empty = F.array().cast("array<string>")
    marked = (pages.join(previous, ["crawl_id", "page_seq"], "left")
              .withColumn("stop_reason",
                          F.when(~F.col("has_next"), F.lit("no_next"))
                           .when(F.col("_names") == F.coalesce("_prev", empty),
                                 F.lit("same_names"))))
    stops = (marked.groupBy("crawl_id")
             .agg(F.min(F.when(F.col("stop_reason").isNotNull(), F.col("page_seq")))
                  .alias("_first_stop")))
    first_stop = F.col("_first_stop")
    kept = first_stop.isNull() | (F.col("page_seq") <= first_stop)
    if not keep_repeat:
        repeat = F.coalesce((F.col("page_seq") == first_stop)
                            & (F.col("stop_reason") == F.lit("same_names")), F.lit(False))
        kept = kept & ~repeat
    return (marked.join(stops, "crawl_id").withColumn("kept", kept)
            .drop("_names", "_prev", "_first_stop"))


def link_list(cards: DataFrame, keep_repeat: bool = True) -> DataFrame:
    return kept_links(cut_pagination(cards, keep_repeat))


def kept_links(marked: DataFrame, *more: str) -> DataFrame:
    """The cards of pages that ``cut_pagination`` marked as kept, with ``more`` columns of their page."""
    return marked.filter("kept").select(
        "crawl_id", "page_seq", *more, F.posexplode("cards").alias("pos", "card")).select(
        "crawl_id", "page_seq", *more, (F.col("pos") + 1).cast("int").alias("card_no"),
        F.col("card.name").alias("name"), F.col("card.url").alias("url"))


def company_links(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Each crawl's company names and links, up to the page where it stopped.

    Writes the link-list CSV under ``output`` (default: a new folder in the
    shared checkpoint folder) and returns the stored rows.
    """
    links = materialize(link_list(listing_cards(_listing(spark, base_dir))))
    write_link_list(links, output or scratch_path(spark, "company-links"))
    return links


def crawl_stats(cards: DataFrame) -> DataFrame:
    marked = cut_pagination(cards)
    per_crawl = marked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.count(F.when(F.col("kept"), 1)).cast("int").alias("kept_pages"),
        F.min_by("stop_reason", F.when(F.col("stop_reason").isNotNull(), F.col("page_seq")))
        .alias("stop_reason"))
    counts = kept_links(marked).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct(F.struct("name", "url")).alias("distinct_links"))
    return (per_crawl.join(counts, "crawl_id", "left")
            .select("crawl_id", "pages", "kept_pages",
                    F.coalesce("stop_reason", F.lit("none")).alias("stop_reason"),
                    F.coalesce("links", F.lit(0)).alias("links"),
                    F.coalesce("distinct_links", F.lit(0)).alias("distinct_links")))


def crawl_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages fetched and kept, stop reason and links of every crawl."""
    return crawl_stats(listing_cards(_listing(spark, base_dir)))


def distinct_links(links: DataFrame) -> DataFrame:
    first = F.min(F.struct("page_seq", "card_no"))
    return (links.groupBy("crawl_id", "name", "url").agg(first.alias("first"))
            .select("crawl_id", "name", "url",
                    F.col("first.page_seq").alias("first_seq"),
                    F.col("first.card_no").alias("first_card")))


def distinct_company_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crawl's links once, at their first position."""
    return distinct_links(link_list(listing_cards(_listing(spark, base_dir))))


# ---------------------------------------------------------------- profile pages


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, PROFILE_PAGES))


def company_code(url) -> F.Column:
    """The last path segment of a profile URL (query and fragment ignored)."""
    url = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.regexp_replace(url, "[?#].*$", ""), "/+$", "")
    return F.element_at(F.split(path, "/"), -1)


def successful(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def current_pages(pages: DataFrame, key: str = "company_code") -> DataFrame:
    """The latest successful page per company code (or per ``key`` column).

    The winner is chosen from narrow columns only (key, fetch time, page id);
    the page bodies are then joined to the winners, so HTML is never sorted
    and, when the winners table is small enough to broadcast, never shuffled.
    """
    ok = successful(pages)
    if key == "company_code":
        ok = ok.withColumn("company_code", company_code("url"))
    winners = (ok.groupBy(key)
               .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    carried = [c for c in ("page_id", "fetched_at", "url", "html") if c != key]
    return ok.join(winners, [key, "page_id"]).select(key, *carried)


def profile_fields(pages: DataFrame, names: list[str] | tuple[str, ...], keep: list[str],
                   error_col: str | None = None) -> DataFrame:
    fields = [_FIELD[n] for n in names]
    out = extract_fields(pages, fields, keep=keep, error_col=error_col)
    if "keywords" in names:
        out = out.withColumn("keywords", join_nonblank("keywords"))
    return out


def extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category and address text of every stored profile page."""
    return profile_fields(_profiles(spark, base_dir), ["category", "address"], ["page_id"])


def extract_attr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute logo and homepage links of every stored profile page."""
    return profile_fields(_profiles(spark, base_dir), ["logo_url", "homepage"], ["page_id"])


def extract_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-blank keyword items of every stored profile page."""
    items = Field("keyword_items", _FIELD["keywords"].selector, "all_text")
    return extract_fields(_profiles(spark, base_dir), [items], keep=["page_id"])


def join_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword items of every profile page joined with ', '."""
    return profile_fields(_profiles(spark, base_dir), ["keywords"], ["page_id"])


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add to each page whether it is ``usable`` for extraction, or the ``reason`` why not."""
    checked = extract_fields(pages, [Field("_layout", LAYOUT, "exists")], keep=pages.columns)
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(F.col("html").isNull(), F.lit("null_html"))
              .when(~F.col("_layout"), F.lit("no_layout")))
    return checked.select(*pages.columns, reason.isNull().alias("usable"), reason.alias("reason"))


def profile_page_validation(spark: SparkSession, base_dir: str, output: str | None = None
                            ) -> DataFrame:
    """Whether each profile page is usable for extraction, and why not.

    Pages are written to ``output`` (default: a new folder in the shared
    checkpoint folder), partitioned by ``usable``.
    """
    checked = write_validated_pages(_profiles(spark, base_dir),
                                    output or scratch_path(spark, "page-validation"))
    return checked.select("page_id", "usable", "reason")


def current_profiles(pages: DataFrame, names=SUMMARY_FIELDS) -> DataFrame:
    current = current_pages(pages)
    return profile_fields(current, list(names), ["company_code", "page_id", "fetched_at"])


def merge_profiles(table: DataFrame | None, pages: DataFrame) -> DataFrame:
    """Upsert the latest successful page of each company into a keyed table.

    A row of ``table`` is replaced only by a page fetched later (ties: higher
    ``page_id``); older or failed fetches never replace it, and merging the
    same pages again changes nothing.
    """
    fresh = current_profiles(pages).select(
        "company_code", "page_id", "fetched_at", *SUMMARY_FIELDS)
    if table is None:
        return fresh
    both = table.select(*fresh.columns).unionByName(fresh)
    latest = F.max_by(F.struct(*fresh.columns[1:]), F.struct("fetched_at", "page_id"))
    return both.groupBy("company_code").agg(latest.alias("r")).select("company_code", "r.*")


def profile_upsert(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The keyed company table after merging every stored profile page into the
    table under ``output`` (default: a new folder in the shared checkpoint folder)."""
    path = output or scratch_path(spark, "companies")
    return upsert(spark, path, _profiles(spark, base_dir), merge_profiles, "company_code")


def facet_counts(profiles: DataFrame) -> DataFrame:
    province = first_token("address")
    return (profiles.withColumn("province", province)
            .groupBy("category", "province")
            .agg(F.count_distinct("company_code").alias("companies")))


def company_facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current company profiles per category and province."""
    return facet_counts(current_profiles(_profiles(spark, base_dir), ["category", "address"]))


def filter_facets(profiles: DataFrame, facets: dict[str, list[str]] | None = None) -> DataFrame:
    """Keep profiles matching every facet (AND across facets, OR within one).

    Keys are column names matched exactly, or ``<column>_prefix`` for a prefix
    match on the stripped value.  A null value fails its facet.
    """
    facets = DEFAULT_FACETS if facets is None else facets
    cond = F.lit(True)
    for key, values in facets.items():
        if key.endswith("_prefix"):
            col = strip_text(key[: -len("_prefix")])
            hit = F.lit(False)
            for v in values:
                hit = hit | col.startswith(v)
        else:
            hit = F.col(key).isin(list(values))
        cond = cond & F.coalesce(hit, F.lit(False))
    return profiles.filter(cond)


def filter_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles in the default industry, region and size facets."""
    profiles = current_profiles(_profiles(spark, base_dir), ["category", "address", "company_type"])
    return filter_facets(profiles).select("company_code", "category", "address", "company_type")


def field_coverage(profiles: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{n}', {n}" for n in PROFILE_COLUMNS)
    long = profiles.select(F.expr(f"stack({len(PROFILE_COLUMNS)}, {pairs}) AS (field, value)"))
    filled = F.count(F.when(F.col("value").isNotNull() & (F.col("value") != ""), 1))
    return (long.groupBy("field")
            .agg(F.count(F.lit(1)).alias("pages"), filled.alias("filled"))
            .withColumn("share", F.col("filled") / F.col("pages")))


def profile_field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each of the twelve profile fields is filled on current pages."""
    return field_coverage(current_profiles(_profiles(spark, base_dir), PROFILE_COLUMNS))


def history(pages: DataFrame) -> DataFrame:
    """Dated versions of each company's summary fields.

    Pages are numbered per company with range partitions, each page is
    compared with its predecessor through an equi-join on (company,
    position - 1), and each version meets the next one the same way, so a
    company fetched very often is spread over many tasks.
    """
    ok = successful(pages).withColumn("company_code", company_code("url"))
    fields = materialize(
        profile_fields(ok, list(SUMMARY_FIELDS), ["company_code", "page_id", "fetched_at"]))
    numbered = number_rows(fields, ["company_code"], ["fetched_at", "page_id"], seq_col="_seq")
    previous = numbered.select("company_code", (F.col("_seq") + 1).alias("_seq"),
                               F.struct(*SUMMARY_FIELDS).alias("_prev"))
    starts = (numbered.join(previous, ["company_code", "_seq"], "left")
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.struct(*SUMMARY_FIELDS)))
              .drop("_prev"))
    versions = number_rows(starts, ["company_code"], ["_seq"], seq_col="version")
    following = versions.select("company_code", (F.col("version") - 1).alias("version"),
                                F.col("fetched_at").alias("valid_to"))
    return (versions.join(following, ["company_code", "version"], "left")
            .select("company_code", F.col("version").cast("int"),
                    F.col("fetched_at").alias("valid_from"), "valid_to", *SUMMARY_FIELDS))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of each company's category, type, headcount and address."""
    return history(_profiles(spark, base_dir))


# Money and headcount fields of a profile: output column, profile field, unit.
FIGURE_FIELDS = [
    ("entry_salary_won", "entry_salary", "원"),
    ("average_salary_won", "average_salary", "원"),
    ("revenue_separate_won", "revenue_separate", "원"),
    ("revenue_consolidated_won", "revenue_consolidated", "원"),
    ("employees_count", "employees", "명"),
]


def figures(profiles: DataFrame) -> DataFrame:
    """Salary, revenue and headcount of current profiles as integers.

    ``unparsed`` lists the fields whose text is present but not a complete
    figure (for example cut off mid-number); missing fields are null only.
    """
    values = [korean_amount(src, unit).alias(out) for out, src, unit in FIGURE_FIELDS]
    bad = [F.when((F.col(src) != "") & korean_amount(src, unit).isNull(), F.lit(src))
           for _, src, unit in FIGURE_FIELDS]
    return profiles.select("company_code", "page_id", *values,
                           F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("unparsed"))


def salary_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salaries, revenue and headcount of current company profiles as numbers."""
    fields = [src for _, src, _ in FIGURE_FIELDS]
    return figures(current_profiles(_profiles(spark, base_dir), fields))


# ---------------------------------------------------------------- saved links


def link_profiles(links: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join saved links to their current page and extract the profile.

    Returns ``(profiles, rejected)``.  Each page is parsed once however many
    links point to it.  ``rejected`` holds the links with a null URL
    ('null_url'), no stored page ('no_page'), no successful page
    ('failed_page') or a page whose extraction failed ('extract_error', with
    the message in ``error``).
    """
    linked = links.withColumn("_url", strip_text("url"))
    success = (F.col("http_status") == 200) & F.col("html").isNotNull()
    # one aggregation per stored url: its latest successful page (null when no
    # fetch succeeded); both uses below read the same shuffle
    # the success flag is computed first, so page bodies never reach the sort
    per_url = (pages.select("url", "page_id", "fetched_at", success.alias("_ok"))
               .groupBy("url")
               .agg(F.max_by("page_id", F.when(F.col("_ok"), F.struct("fetched_at", "page_id")))
                    .alias("_winner")))
    current = (pages.join(per_url.filter(F.col("_winner").isNotNull())
                          .withColumnRenamed("_winner", "page_id"), ["url", "page_id"])
               .select("url", "page_id", "fetched_at", "html"))
    profiles = (profile_fields(current, PROFILE_COLUMNS, ["url", "page_id"], error_col="_error")
                .withColumnRenamed("url", "_url"))
    known = per_url.select(F.col("url").alias("_url"), "_winner", F.lit(True).alias("_known"))
    # stored once, as both results below read it
    joined = materialize(linked.join(known, "_url", "left").join(profiles, "_url", "left"))
    extracted = F.col("page_id").isNotNull() & F.col("_error").isNull()
    good = joined.filter(extracted).select(
        "list_id", "line_no", "page_id", "name", *PROFILE_COLUMNS)
    reason = (F.when(F.col("_url").isNull(), F.lit("null_url"))
              .when(F.col("_known").isNull(), F.lit("no_page"))
              .when(F.col("page_id").isNull(), F.lit("failed_page"))
              .otherwise(F.lit("extract_error")))
    rejected = joined.filter(~extracted).select(
        "list_id", "line_no", "name", "url", reason.alias("reason"),
        F.col("_error").alias("error"))
    return good, rejected


def company_details(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The thirteen-field company profile of every saved link with a current page.

    Writes the profiles CSV and the rejected links under ``output`` (default:
    a new folder in the shared checkpoint folder) and returns the profiles.
    """
    links = read_table(spark, base_dir, SAVED_LINKS)
    good, rejected = link_profiles(links, _profiles(spark, base_dir))
    root = output or scratch_path(spark, "company-details")
    write_profiles(good, rejected, f"{root}/profiles", f"{root}/rejected")
    return good


def page_ages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The page that was current for each link when its list was saved, and its age."""
    fetches = successful(pages).select(F.col("url").alias("_url"), "fetched_at", "page_id")
    saved = links.select("list_id", "line_no", "saved_at", strip_text("url").alias("_url"))
    dated = (latest_event(saved, fetches, "_url", "saved_at", "fetched_at", "page_id")
             .select("list_id", "line_no", "event.page_id", "event.fetched_at",
                     (F.col("saved_at") - F.col("event.fetched_at")).alias("_age")))
    # Taken from the interval, the seconds don't depend on the session's time zone.
    seconds = F.expr("extract(DAY FROM _age) * 86400L + extract(HOUR FROM _age) * 3600 "
                     "+ extract(MINUTE FROM _age) * 60 + floor(extract(SECOND FROM _age))")
    return dated.select("list_id", "line_no", "page_id", "fetched_at", seconds.cast("long").alias("age_s"))


def link_profile_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How old each saved link's current profile page was when the list was saved."""
    return page_ages(read_table(spark, base_dir, SAVED_LINKS), read_table(spark, base_dir, PROFILE_PAGES))


# ---------------------------------------------------------------- sinks


def write_link_list(links: DataFrame, path: str) -> None:
    """The link list as BOM-prefixed CSV with headers 기업명, 링크, in crawl,
    page and card order (range-partitioned, so part files follow that order)."""
    ordered = links.orderBy("crawl_id", "page_seq", "card_no").select("name", "url")
    write_csv(ordered, path, LINK_HEADERS)


def write_profiles(profiles: DataFrame, rejected: DataFrame, path: str, rejected_path: str) -> None:
    """Profiles as BOM-prefixed CSV with the 13 Korean headers (no link column),
    and the rejected links with their reason."""
    write_csv(profiles.orderBy("list_id", "line_no").select("name", *PROFILE_COLUMNS),
              path, PROFILE_HEADERS)
    write_csv(rejected.orderBy("list_id", "line_no"), rejected_path)


def write_validated_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write profile pages with ``usable`` and ``reason``, usable and quarantined
    ones in partitions of their own; returns the stored pages."""
    checked = validate_pages(pages)
    checked.write.partitionBy("usable").parquet(path)
    return pages.sparkSession.read.schema(checked.schema).parquet(path)


# ---------------------------------------------------------------- DuckDB statements
PAGE_AGES_SQL = """
SELECT l.list_id, l.line_no, p.page_id, p.fetched_at,
       floor(epoch_us(l.saved_at - p.fetched_at) / 1000000)::BIGINT AS age_s
FROM saved_links l LEFT JOIN LATERAL (
  SELECT page_id, fetched_at FROM profile_pages
  WHERE url = trim(l.url) AND http_status = 200 AND html IS NOT NULL AND fetched_at <= l.saved_at
  ORDER BY fetched_at DESC, page_id DESC LIMIT 1) p ON true"""
