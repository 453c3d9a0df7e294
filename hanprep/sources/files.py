"""CSV, JSON-array and document-folder readers and writers.

CSV files are UTF-8 with a header row and a byte-order mark, the way
spreadsheet tools expect Korean text.  Spark has no ``utf-8-sig`` charset, so
the mark is written as the first character of the first header name; a
reader with a declared schema skips the header line and never sees it.
Values are written exactly: no trimming, doubled quotes inside quoted values,
``""`` for an empty string and nothing for null, so both survive a round trip.

JSON outputs are arrays of records with non-ASCII text unescaped.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

BOM = "\ufeff"
DOCUMENT_NAME = r"^(\d+)\.txt$"
# Placeholder for a quoted empty CSV field while reading; mapped back to ''.
_EMPTY_MARK = "\u0001"
LINES_AT_ONCE = 500


# ---------------------------------------------------------------- CSV


def write_csv(df: DataFrame, path: str, headers: Sequence[str] | None = None,
              bom: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV with a header (renamed to ``headers``)."""
    names = list(headers or df.columns)
    if len(names) != len(df.columns):
        raise ValueError("one header per column is needed")
    if bom:
        names[0] = BOM + names[0]
    out = df.select(*(F.col(c).cast("string").alias(n) for c, n in zip(df.columns, names)))
    (out.write.mode(mode)
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str],
                     with_position: bool = False) -> DataFrame:
    """Read CSV files with a header as all-string columns named ``columns``.

    Quoted newlines, doubled quotes and surrounding spaces are kept; an empty
    quoted value reads as '' and an empty unquoted one as null.  With
    ``with_position``, adds ``_file`` and ``_pos`` giving each row's file and
    its order within that file.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"')
          .option("emptyValue", _EMPTY_MARK)
          .csv(path))
    restored = [F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                for c in columns]
    if with_position:
        restored += [F.col("_metadata.file_path").alias("_file"),
                     F.monotonically_increasing_id().alias("_pos")]
    return df.select(*restored)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """A saved link-list CSV (headers 기업명, 링크) as ``name``, ``url`` strings."""
    return read_csv_strings(spark, path, ["name", "url"])


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of the CSV files at ``path`` (byte-order mark removed)."""
    names = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    return [n.lstrip(BOM) for n in names]


# ---------------------------------------------------------------- JSON arrays


def json_array_text(records: list[dict], indent: int) -> str:
    return json.dumps(records, ensure_ascii=False, indent=indent)


def array_lines(batches: Iterator[pa.RecordBatch], keys: Sequence[str], indent: int) -> Iterator[pa.RecordBatch]:
    """The records' texts within an array; a last column marks the one that closes it.

    Only ``LINES_AT_ONCE`` records are held as text, however many a batch has.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, LINES_AT_ONCE):
            lines = []
            for *values, closing in zip(*batch.slice(start, LINES_AT_ONCE).columns):
                record = {k: _plain(v.as_py()) for k, v in zip(keys, values)}
                text = json_array_text([record], indent)[2:-2]  # without the brackets' lines
                lines.append(text + ("\n]" if closing.as_py() else ","))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])


def write_json_array(df: DataFrame, path: str, order_by: Sequence[str], keys: dict[str, str],
                     indent: int = 2) -> None:
    """Write all records as one JSON array in ordered part files.

    ``keys`` maps columns to output keys, in output order.  The part files,
    joined in name order, are the array: rows are range-partitioned on the
    ordering (which must be unique) and streamed, so no task holds the array.
    """
    columns = list(keys)
    last = df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).select(*order_by).first()
    is_last = F.lit(True)
    for name in order_by:
        is_last = is_last & F.col(name).eqNullSafe(F.lit(last[name] if last else None))
    ordered = (df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order_by])
               .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
               .select(*columns, is_last.alias("_last")))

    names = list(keys.values())
    opening = df.sparkSession.createDataFrame([("[" if last else "[]",)], "value string").coalesce(1)
    (opening.union(ordered.mapInArrow(lambda batches: array_lines(batches, names, indent), "value string"))
     .write.mode("errorifexists").option("lineSep", "\n").text(path))


def _plain(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def finished_folders(path: str, prefix: str) -> list[str]:
    """Names of the folders under ``path`` that a Spark writer has completed, sorted."""
    from pyarrow import fs as pafs
    filesystem, root = pafs.FileSystem.from_uri(file_uri(path))
    found = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    return sorted(
        info.base_name for info in found
        if info.type == pafs.FileType.Directory and info.base_name.startswith(prefix)
        and filesystem.get_file_info(f"{info.path}/_SUCCESS").type != pafs.FileType.NotFound)


def file_uri(path: str) -> str:
    """``path`` as a URI for Arrow's file systems (plain paths are local files)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", path) else f"file://{path}"


def read_json_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Every file under ``path`` matching ``pattern``, whole, with its path."""
    return (spark.read.option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("content")))


# ---------------------------------------------------------------- documents


def read_document_pages(spark: SparkSession, folder: str,
                        decoder: Callable[[bytes], list[str]],
                        name_pattern: str = DOCUMENT_NAME) -> DataFrame:
    """One row per page of every document file in ``folder``; see ``decode_pages``.

    Spark passes over files without a single byte.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return decode_pages(files, decoder, name_pattern)


def decode_pages(files: DataFrame, decoder: Callable[[bytes], list[str]],
                 name_pattern: str = DOCUMENT_NAME) -> DataFrame:
    """One row per page of document files (``path``, ``content``).

    ``decoder`` turns a file's bytes into its ordered page texts.  The file
    name must match ``name_pattern``, whose first group is the numeric
    ``doc_id``; other files are skipped before their content is read.
    Columns: ``doc_id``, ``page_no`` (from 1), ``text`` exactly as decoded.
    """
    files = (files.withColumn("_name", F.regexp_extract("path", r"([^/]+)$", 1))
             .filter(F.col("_name").rlike(name_pattern))
             .select(F.regexp_extract("_name", name_pattern, 1).cast("long").alias("doc_id"),
                     "content"))
    schema = StructType([StructField("doc_id", LongType()), StructField("page_no", IntegerType()),
                         StructField("text", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, numbers, texts = [], [], []
            for doc_id, content in zip(batch["doc_id"], batch["content"]):
                for i, page in enumerate(decoder(bytes(content)), start=1):
                    ids.append(int(doc_id))
                    numbers.append(i)
                    texts.append(page)
            yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"),
                                "page_no": pd.array(numbers, dtype="Int32"), "text": texts})

    return files.mapInPandas(decode, schema)


def form_feed_pages(content: bytes) -> list[str]:
    """Decoder for UTF-8 text files whose pages are separated by form feeds."""
    return content.decode("utf-8").split("\f")
