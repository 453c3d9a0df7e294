"""Round trips through the CSV and JSON sinks."""

import json
import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hanprep.sources.files import BOM, array_lines, read_csv_strings, write_csv, write_json_array
from tests.conftest import rows_of


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # made-up company names and codes
    rows = [("(주)가나 & Co", "012345"), ('quote " and, comma', " trailing "), ("line\nbreak", ""),
            ("NA", None), ("", "x")]
    df = spark.createDataFrame(rows, "name string, url string").coalesce(1)
    path = str(tmp_path / "links")
    write_csv(df, path, ["기업명", "링크"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.read().startswith(BOM + "기업명,링크\n")
    back = read_csv_strings(spark, path, ["name", "url"])
    assert rows_of(back) == sorted(rows, key=repr)


def _json_files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".json") or (n.startswith("part-") and n.endswith(".txt")):
                with open(os.path.join(d, n), encoding="utf-8") as f:
                    text = f.read()
                if text.strip():
                    out[os.path.relpath(os.path.join(d, n), root)] = json.loads(text)
    return out


def _joined_parts(root):
    """The part files' texts in name order, and how many of them have any."""
    texts = []
    for name in sorted(n for n in os.listdir(root) if n.startswith("part-")):
        with open(os.path.join(root, name), encoding="utf-8") as f:
            texts.append(f.read())
    return "".join(texts), sum(map(bool, texts))


def test_company_links_csv(spark, sf001, tmp_path):
    from hanprep.plans import companies
    out = str(tmp_path / "links")
    links = companies.company_links(spark, sf001, output=out)
    back = read_csv_strings(spark, out, ["name", "url"], with_position=True)
    got = [(r.name, r.url) for r in back.orderBy("_file", "_pos").collect()]
    want = [(r.name, r.url) for r in links.orderBy("crawl_id", "page_seq", "card_no").collect()]
    assert got == want
    first = sorted(f for f in os.listdir(out) if f.endswith(".csv"))[0]
    with open(os.path.join(out, first), encoding="utf-8") as f:
        assert f.readline() == BOM + "기업명,링크\n"


def test_company_details_csv_and_rejects(spark, sf001, tmp_path):
    from hanprep.plans import companies
    out = str(tmp_path / "details")
    good = companies.company_details(spark, sf001, output=out)
    profiles = read_csv_strings(spark, f"{out}/profiles", ["name", *companies.PROFILE_COLUMNS])
    assert profiles.count() == good.count()
    rejected = spark.read.option("header", True).csv(f"{out}/rejected")
    assert set(r.reason for r in rejected.collect()) <= {"null_url", "no_page", "failed_page"}
    with open(os.path.join(f"{out}/profiles", sorted(
            f for f in os.listdir(f"{out}/profiles") if f.endswith(".csv"))[0]),
            encoding="utf-8") as f:
        assert f.readline().rstrip("\n").split(",") == [BOM + "기업명"] + companies.PROFILE_HEADERS[1:]


def test_document_folder_reader(spark, tmp_path):
    from hanprep.sources.files import form_feed_pages, read_document_pages
    # made-up documents; one file name does not match the pattern
    (tmp_path / "12.txt").write_text("첫 쪽\fsecond\f\flast", encoding="utf-8")
    (tmp_path / "7.txt").write_text("only page", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("skip me\fplease", encoding="utf-8")
    got = rows_of(read_document_pages(spark, str(tmp_path), form_feed_pages))
    assert got == sorted([(12, 1, "첫 쪽"), (12, 2, "second"), (12, 3, ""), (12, 4, "last"),
                          (7, 1, "only page")], key=repr)


def test_question_file_loader(spark, tmp_path):
    from hanprep.plans.questions import invalid_question_count, load_question_file
    # made-up question file: quoted newline, braces, blank and empty cells, a repeat
    path = tmp_path / "q.csv"
    path.write_text(BOM + 'category,문제\nA,"두 줄\n질문"\nB,{key} %s\nC,"  "\nD,\nE,{key} %s\n',
                    encoding="utf-8")
    loaded = load_question_file(spark, str(path))
    got = [(r.line_no, r.question, r.valid) for r in loaded.orderBy("line_no").collect()]
    assert got == [(1, "두 줄\n질문", True), (2, "{key} %s", True), (3, "  ", False),
                   (4, None, False), (5, "{key} %s", True)]
    assert invalid_question_count(loaded) == 2
    with pytest.raises(ValueError):
        load_question_file(spark, str(path), column="question")
    with pytest.raises(Exception):
        load_question_file(spark, str(tmp_path / "missing.csv"))


def test_compaction_is_idempotent(spark, sf001, tmp_path):
    from hanprep.plans import generation_log as gl
    from hanprep.sources.tables import read_table
    out = str(tmp_path / "log")
    first = rows_of(gl.call_log_compaction(spark, sf001, output=out))
    gl.compact_calls(read_table(spark, sf001, "generation_calls"), out)  # run again in place
    again = rows_of(spark.read.parquet(out).select(*gl.CALL_COLUMNS, "day"))
    assert first == again
    days = [d for d in os.listdir(out) if d.startswith("day=")]
    assert days and len(days) == len({r[-1] for r in first})


def test_json_array_is_the_same_from_several_files(spark, tmp_path):
    rows = spark.range(500).selectExpr("id", "concat('줄 ', id) AS text")
    for n in (500, 1, 0):
        out = str(tmp_path / f"array-{n}")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            write_json_array(rows.filter(f"id < {n}"), out, ["id"], {"id": "번호", "text": "text"})
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        text, files = _joined_parts(out)
        expected = [{"번호": i, "text": f"줄 {i}"} for i in range(n)]
        assert text == json.dumps(expected, ensure_ascii=False, indent=2) + "\n"
        assert files > 2 or n < 500


def test_json_array_is_made_a_few_records_at_a_time():
    n = 5000
    batch = pa.RecordBatch.from_pydict({"text": ["글" * 1000] * n, "n": [None, *range(1, n)], "_last": [False] * n})
    tracemalloc.start()
    made = 0
    for lines in array_lines(iter([batch]), ["text", "n"], indent=2):
        made += lines.num_rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert made == n and peak < batch.nbytes / 4
    assert lines["value"][-1].as_py() == json.dumps([{"text": "글" * 1000, "n": n - 1}], ensure_ascii=False,
                                                    indent=2)[2:-2] + ","
