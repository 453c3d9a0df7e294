"""Token ids of a corpus in ordered Parquet files.

Files hold one row per document in ascending ``doc_id`` order (nulls first),
and the order of the files continues it, so together they are one stream of
ids.  A row has the document's ids as a list column, their number, and the
place of its first id in its file.

Ids are dictionary-encoded; the numeric columns are delta-encoded.  Row groups
and pages are small enough for the page index to skip most of a file when a
few documents are read, and reading numbers alone touches no ids.

Defined cases: a null text is an empty one and has the end id only; documents
with equal ids are ordered by text; an empty corpus gives an empty folder.  The
name of an added token, such as an end mark, in a text becomes that token's id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hanprep.llm.segments import SegmentEncoder, text_groups
from hanprep.session import scratch_path
from hanprep.sources.tables import read_table

SCHEMA = "file_no int, doc_id bigint, place bigint, n_tokens bigint, ids array<int>"
WRITER_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}
# After a space, these bytes begin white space or may begin a wide space.
_OPEN = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
# Letters, digits and signs never share a token; 0 marks bytes that tell nothing,
# among them the apostrophe, which joins the letters of short forms.
_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KINDS = np.array([0 if i > 126 or i < 33 or chr(i) == "'" else _LETTER if chr(i).isalpha()
                   else _DIGIT if chr(i).isdigit() else _SIGN for i in range(256)], np.uint8)


# Byte-level vocabularies write each byte as a visible character: printable
# Latin-1 as itself, the other bytes as the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def _token_bounds(data: np.ndarray) -> np.ndarray:
    """Places that byte-level BPE never merges across."""
    begins = data == ord(" ")
    begins[:-1] &= ~_OPEN[data[1:]]
    kinds = _KINDS[data]
    # Accented Latin letters take two bytes, the first of which is 0xC3.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[accented] = kinds[accented + 1] = _LETTER
    begins[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    return begins


def segment_tokenizer(definition: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """An encoder for a byte-level BPE tokenizer of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    merge = tokenizer.model.tokenize

    def letters(segment: str) -> str:
        if segment.isascii():
            return segment.replace(" ", chr(_BYTE_LETTERS[32]))
        return segment.encode().decode("latin-1").translate(_BYTE_LETTERS)

    def encode(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A segment of letters, with or without a space before them, is one
        # unit of the merges; only the others need the tokenizer's own splitting.
        found = [[t.id for t in merge(letters(s))]
                 if s.isalpha() or s[:1] == " " and s[1:].isalpha() else None for s in segments]
        mixed = [i for i, ids in enumerate(found) if ids is None]
        rest = tokenizer.encode_batch_fast([segments[i] for i in mixed], add_special_tokens=False)
        for i, encoded in zip(mixed, rest):
            found[i] = encoded.ids
        lengths = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths
    by_segments = SegmentEncoder(_token_bounds, encode)
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if not names:
        return by_segments
    has_name = re.compile("|".join(map(re.escape, names))).search

    def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Segments would cut a token's name, so texts with one are encoded whole.
        whole = [i for i, text in enumerate(texts) if has_name(text)]
        if not whole:
            return by_segments(texts)
        rest = list(texts)
        for i in whole:
            rest[i] = ""
        ids, lengths = by_segments(rest)
        found = [tokenizer.encode(texts[i], add_special_tokens=False).ids for i in whole]
        sizes = [len(f) for f in found]
        ids = np.insert(ids, np.repeat(np.cumsum(lengths)[whole], sizes), np.concatenate(found))
        lengths[whole] = sizes
        return ids, lengths
    return encode_texts


def _encoding(definition: str,
              end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, place = segment_tokenizer(definition), 0
        file_no = TaskContext.get().partitionId()
        for batch in batches:
            for start, texts in text_groups(t.as_py() for t in batch.column(1)):
                ids, lengths = encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                bounds = np.r_[0, np.cumsum(lengths + 1)]
                yield pa.record_batch(
                    [pa.array(np.full(len(texts), file_no, np.int32)),
                     batch.column(0).slice(start, len(texts)), pa.array(place + bounds[:-1]),
                     pa.array(lengths + 1),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    names=["file_no", "doc_id", "place", "n_tokens", "ids"])
                place += int(bounds[-1])
    return run


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode the ``text`` of every document and write the ids to a new folder."""
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
     .mapInArrow(_encoding(definition, end_id), SCHEMA)
     .write.options(**WRITER_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the number of ids before them in the stream.

    A filter on ``doc_id`` reaches the page index, and a selection without
    ``ids`` reads no ids.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.groupBy("file_no").agg(F.sum("n_tokens").alias("in_file"))
              .select("file_no", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("base")))
    return (files.join(F.broadcast(starts), "file_no")  # one row per file
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        bounds = lists.offsets.to_pylist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text, which travels to the tasks with their code."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, and read back where each lies and its checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, base_dir, "documents"), read_definition(), path)
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
