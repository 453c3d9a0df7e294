"""Folders of JSON files that are published all together or not at all.

A folder holds numbered editions.  Tasks write an edition's files under their
final names, and once every task has succeeded Spark commits the edition by
adding its ``_SUCCESS`` mark.  Readers take the last marked edition, so they see either
all files of a job or none, and no file that a newer edition lacks.  A failed
job takes its own files away again.  Publish to one folder from one job at
a time; older editions may be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from hanprep.sources.files import file_uri, finished_folders, read_json_files

_FILE = "_file"


@dataclass
class WrittenFiles(WriterCommitMessage):
    files: int


class JsonFileWriter(DataSourceArrowWriter):
    """Writes rows that arrive file by file, each file as one JSON array."""

    def __init__(self, path: str, indent: int) -> None:
        editions = finished_folders(path, "edition=")
        number = int(editions[-1].split("=")[1].split("-")[0]) + 1 if editions else 1
        self.folder = f"{path}/edition={number:09d}-{uuid.uuid4().hex[:12]}"
        self.indent = indent

    def _put(self, name: str, content: str) -> None:
        from pyarrow import fs as pafs
        filesystem, target = pafs.FileSystem.from_uri(file_uri(f"{self.folder}/{name}"))
        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(target) as out:
            out.write(content.encode("utf-8"))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, name, records = 0, None, []
        for batch in iterator:
            for record in batch.to_pylist():
                file = record.pop(_FILE)
                if records and file != name:
                    self._put(name, json.dumps(records, ensure_ascii=False, indent=self.indent))
                    files, records = files + 1, []
                name = file
                records.append(record)
        if records:
            self._put(name, json.dumps(records, ensure_ascii=False, indent=self.indent))
            files += 1
        return WrittenFiles(files)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        self._put("_SUCCESS", "")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        from pyarrow import fs as pafs
        filesystem, folder = pafs.FileSystem.from_uri(file_uri(self.folder))
        if filesystem.get_file_info(folder).type != pafs.FileType.NotFound:
            filesystem.delete_dir(folder)


class JsonFileSource(DataSource):
    """The Spark data source behind ``publish_json_files``."""

    @classmethod
    def name(cls) -> str:
        return "published_json_files"

    def writer(self, schema, overwrite: bool) -> JsonFileWriter:
        return JsonFileWriter(self.options["path"], int(self.options["indent"]))


def publish_json_files(df: DataFrame, path: str, file_name: Column, order_by: Sequence[str],
                       keys: dict[str, str], indent: int = 4) -> None:
    """Write an edition of ``path`` with one JSON array for each ``file_name``.

    Files must be small (for example 200 records), as a task holds one at a
    time.  Records are in the order of ``order_by``; ``keys`` maps columns
    to output keys, in output order.
    """
    df.sparkSession.dataSource.register(JsonFileSource)
    (df.select(file_name.alias(_FILE), F.struct(*order_by).alias("_place"),
               *[F.col(c).alias(key) for c, key in keys.items()])
     .repartition(_FILE).sortWithinPartitions(_FILE, "_place").drop("_place")
     .write.format(JsonFileSource.name()).mode("append")
     .option("path", path.rstrip("/")).option("indent", indent).save())


def published_folder(path: str) -> str | None:
    """The folder of the last complete edition, if there is one."""
    editions = finished_folders(path, "edition=")
    return f"{path.rstrip('/')}/{editions[-1]}" if editions else None


def read_published_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of the last complete edition, whole: ``file`` and ``content``."""
    folder = published_folder(path)
    if folder is None:
        return spark.createDataFrame([], "file string, content string")
    return read_json_files(spark, folder)
