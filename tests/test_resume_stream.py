"""Résumé files are read and asked about once, whenever they arrive."""

from hanprep.sources.files import form_feed_pages
from hanprep.streaming.resumes import take_in_resumes
from tests.conftest import rows_of


def test_files_are_taken_in_once(spark, tmp_path):
    folder, work = tmp_path / "files", str(tmp_path / "work")
    folder.mkdir()
    asked = spark.sparkContext.accumulator(0)

    def backend(prompt, **_):
        asked.add(1)
        return f'{{"email": "{len(prompt)}"}}'

    def intake():
        facts = take_in_resumes(spark, str(folder), work, form_feed_pages, backend, "m", "{text}")
        return rows_of(facts.select("doc_id", "pages", "email", "parsed"))
    # made-up résumés
    (folder / "1.txt").write_text("one\fpage two\f", "utf-8")
    (folder / "notes.md").write_text("not a résumé", "utf-8")
    assert intake() == [(1, 3, "13", True)] and asked.value == 1
    (folder / "2.txt").write_text("x", "utf-8")
    assert intake() == intake() == [(1, 3, "13", True), (2, 1, "1", True)] and asked.value == 2
