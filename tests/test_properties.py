"""Property tests: pagination and numbering against short sequential models.

Each example runs Spark jobs, so the example counts are kept small.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hanprep.operators.ordering import first_rows, number_rows
from hanprep.plans import companies as c

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

page = st.tuples(st.lists(st.sampled_from(["A", "B", "C", ""]), max_size=4), st.booleans())
crawls = st.dictionaries(st.integers(1, 4), st.lists(page, min_size=1, max_size=6),
                         min_size=1, max_size=3)


def _sequential(crawl_pages, keep_repeat=True):
    out = []
    for crawl_id, pages in sorted(crawl_pages.items()):
        prev = set()
        for seq, (names, has_next) in enumerate(pages, 1):
            stop = (not has_next) or set(names) == prev
            if stop and not has_next or not stop or keep_repeat:
                out += [(crawl_id, seq, n, name) for n, name in enumerate(names, 1)]
            if stop:
                break
            prev = set(names)
    return sorted(out)


@SLOW
@given(crawls, st.booleans())
def test_cut_pagination_matches_loop(spark, crawl_pages, keep_repeat):
    start = dt.datetime(2026, 1, 1)
    rows = [(crawl_id, i + 1, start + dt.timedelta(seconds=i),
             [{"name": n, "url": f"/c/{n}"} for n in names], has_next)
            for crawl_id, pages in crawl_pages.items()
            for i, (names, has_next) in enumerate(pages)]
    cards = spark.createDataFrame(
        rows, "crawl_id long, page_no int, fetched_at timestamp_ntz, "
              "cards array<struct<name:string,url:string>>, has_next boolean").repartition(3)
    got = sorted(tuple(r) for r in c.link_list(cards, keep_repeat)
                 .select("crawl_id", "page_seq", "card_no", "name").collect())
    assert got == _sequential(crawl_pages, keep_repeat)


groups = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10_000)), min_size=1, max_size=60,
                  unique_by=lambda r: r[1])


@SLOW
@given(groups, st.integers(1, 5), st.integers(1, 8))
def test_numbering_matches_sorting(spark, rows, partitions, bound):
    df = spark.createDataFrame(rows, "g long, k long").repartition(partitions)
    want_all = []
    for g in sorted({r[0] for r in rows}):
        keys = sorted(k for gg, k in rows if gg == g)
        want_all += [(g, k, i) for i, k in enumerate(keys, 1)]
    got_all = sorted(tuple(r) for r in number_rows(df, ["g"], ["k"], partitions=partitions)
                     .select("g", "k", "seq").collect())
    assert got_all == want_all
    got_first = sorted(tuple(r) for r in first_rows(df, ["g"], ["k"], bound=bound, salt_buckets=3)
                       .select("g", "k", "seq").collect())
    assert got_first == [r for r in want_all if r[2] <= bound]


def test_repeat_dropped_only_when_asked(spark):
    rows = [(1, 1, dt.datetime(2026, 1, 1, 0, 0, 1), [{"name": "A", "url": "/a"}], True),
            (1, 2, dt.datetime(2026, 1, 1, 0, 0, 2), [{"name": "A", "url": "/a"}], True)]
    cards = spark.createDataFrame(
        rows, "crawl_id long, page_no int, fetched_at timestamp_ntz, "
              "cards array<struct<name:string,url:string>>, has_next boolean")
    assert c.link_list(cards).count() == 2
    assert c.link_list(cards, keep_repeat=False).filter(F.col("page_seq") == 2).count() == 0


texts = st.text(alphabet=st.sampled_from(list(" \t\n　  \x1fab가{}%")), max_size=8)


@SLOW
@given(st.lists(texts, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    from hanprep.functions.text import join_nonblank, strip_text
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", strip_text("v").alias("s")).collect()}
    assert got == {i: v.strip() for i, v in enumerate(values)}
    joined = spark.createDataFrame([(values,)], "items array<string>").select(
        join_nonblank("items")).first()[0]
    assert joined == ", ".join(v.strip() for v in values if v.strip())


@SLOW
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab가 {}%s\n")), max_size=10),
                min_size=1, max_size=20), st.integers(1, 4))
def test_render_prompt_matches_format(spark, questions, level):
    from hanprep.functions.prompts import render_prompt
    template = "L{level} Q: {question}"
    df = spark.createDataFrame([(i, q, level) for i, q in enumerate(questions)],
                               "i int, question string, level int")
    got = {r.i: r.p for r in df.select("i", render_prompt(
        template, level="level", question="question").alias("p")).collect()}
    assert got == {i: template.format(level=level, question=q) for i, q in enumerate(questions)}
