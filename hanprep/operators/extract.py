"""Field extraction from stored pages in one Arrow-batched Python stage.

Each page is parsed once and every requested field is read from the same
tree.  Only the pass-through columns and the extracted fields leave the stage:
the HTML column is dropped there, so later shuffles never move page bodies.
Filters on the scan (status, null HTML) belong before this stage, because
Spark cannot push a filter through a Python stage.  Parsing is CPU-bound:
give the stage enough partitions (``session.spread`` on the page scan).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, StringType, StructField, StructType,
)

from hanprep.operators.html import Element, parse_html, select, select_one

TAKES = ("text", "attr", "texts", "all_text", "exists")


@dataclass(frozen=True)
class Field:
    """One value to read from a page.

    ``take`` is
      * ``text``: stripped text of the first match, '' if none;
      * ``attr``: attribute ``attr`` of the first match, '' if no match and
        null if the element lacks it; made absolute against the page URL when
        ``absolute``;
      * ``texts``: raw texts of all matches, in document order;
      * ``all_text``: stripped, non-blank texts of all matches;
      * ``exists``: whether anything matches.
    """

    name: str
    selector: str
    take: str = "text"
    attr: str | None = None
    absolute: bool = False

    def __post_init__(self):
        if self.take not in TAKES:
            raise ValueError(f"unknown take {self.take!r}")
        if self.take == "attr" and not self.attr:
            raise ValueError("an attr field needs the attribute name")

    @property
    def data_type(self) -> DataType:
        if self.take in ("texts", "all_text"):
            return ArrayType(StringType(), containsNull=False)
        if self.take == "exists":
            return BooleanType()
        return StringType()

    def empty_value(self):
        if self.take in ("texts", "all_text"):
            return []
        if self.take == "exists":
            return False
        return ""

    def read(self, root: Element, page_url: str | None):
        if self.take == "text":
            el = select_one(root, self.selector)
            return "" if el is None else el.text().strip()
        if self.take == "attr":
            el = select_one(root, self.selector)
            if el is None:
                return ""
            value = el.get(self.attr)
            if value is None:
                return None
            return absolute_url(page_url, value) if self.absolute else value
        if self.take == "exists":
            return select_one(root, self.selector) is not None
        texts = [el.text() for el in select(root, self.selector)]
        if self.take == "texts":
            return texts
        return [t.strip() for t in texts if t.strip()]


def absolute_url(base: str | None, link: str | None) -> str | None:
    if link is None:
        return None
    link = link.strip()
    if not base:
        return link
    return urljoin(base, link)


def _output_schema(df: DataFrame, keep: Sequence[str], extra: list[StructField]) -> StructType:
    fields = {f.name: f for f in df.schema.fields}
    return StructType([fields[c] for c in keep] + extra)


def extract_fields(pages: DataFrame, fields: Sequence[Field], keep: Sequence[str],
                   html_col: str = "html", url_col: str = "url",
                   error_col: str | None = None) -> DataFrame:
    """One output row per page: the ``keep`` columns and one column per field.

    A null page body gives every field its empty value ('' / [] / false).
    With ``error_col``, a page whose extraction fails gets empty values and
    the error message in that column, and the stage goes on; without it the
    failure fails the task.
    """
    fields = list(fields)
    keep = list(keep)
    extra = [StructField(f.name, f.data_type, True) for f in fields]
    if error_col:
        extra.append(StructField(error_col, StringType(), True))
    schema = _output_schema(pages, keep, extra)
    needed = list(dict.fromkeys([*keep, html_col, url_col]))

    def read_page(markup, url):
        if markup is None or (isinstance(markup, float) and pd.isna(markup)):
            return [f.empty_value() for f in fields], None
        try:
            root = parse_html(markup)
            return [f.read(root, url) for f in fields], None
        except Exception as exc:
            if not error_col:
                raise
            return [f.empty_value() for f in fields], f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values: dict[str, list] = {f.name: [] for f in fields}
            errors: list[str | None] = []
            for markup, url in zip(batch[html_col], batch[url_col]):
                row, error = read_page(markup, url)
                for f, v in zip(fields, row):
                    values[f.name].append(v)
                errors.append(error)
            out = batch[keep].copy()
            for f in fields:
                out[f.name] = values[f.name]
            if error_col:
                out[error_col] = errors
            yield out

    return pages.select(*needed).mapInPandas(run, schema)


CARD_TYPE = ArrayType(StructType([StructField("name", StringType(), True),
                                  StructField("url", StringType(), True)]), containsNull=False)


def extract_cards(pages: DataFrame, card_selector: str, anchor_selector: str,
                  next_selector: str, keep: Sequence[str], html_col: str = "html",
                  url_col: str = "url") -> DataFrame:
    """Result cards of listing pages, and whether a next-page link exists.

    ``cards`` lists, in page order, ``(name, url)`` for every card that has the
    anchor: the anchor's stripped text (possibly '') and its ``href`` made
    absolute.  Cards without the anchor are skipped.  A null page body gives
    no cards and no next link.
    """
    keep = list(keep)
    schema = _output_schema(pages, keep, [StructField("cards", CARD_TYPE, True),
                                          StructField("has_next", BooleanType(), True)])
    needed = list(dict.fromkeys([*keep, html_col, url_col]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cards_col, next_col = [], []
            for markup, url in zip(batch[html_col], batch[url_col]):
                if markup is None or (isinstance(markup, float) and pd.isna(markup)):
                    cards_col.append([])
                    next_col.append(False)
                    continue
                root = parse_html(markup)
                cards = []
                for card in select(root, card_selector):
                    anchor = select_one(card, anchor_selector)
                    if anchor is None:
                        continue
                    cards.append({"name": anchor.text().strip(),
                                  "url": absolute_url(url, anchor.get("href"))})
                cards_col.append(cards)
                next_col.append(select_one(root, next_selector) is not None)
            out = batch[keep].copy()
            out["cards"] = cards_col
            out["has_next"] = next_col
            yield out

    return pages.select(*needed).mapInPandas(run, schema)
