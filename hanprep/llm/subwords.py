"""Exact SentencePiece BPE encoding and decoding by vectorised merge rounds.

All distinct segments of a batch lie in one flat array of symbols.  A round
finds each segment's best pair (a segmented minimum of pair ranks), merges it
wherever it occurs, leftmost first, and compacts the array.  Segments without
a known pair leave the array, until none remains.

A repeated pair may only merge everywhere at once if merging it can't make a
better pair; otherwise only its leftmost occurrence merges in that round.

Defined cases: a null text is encoded as an empty one, which has the end id
only; characters outside the vocabulary become byte tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.llm.hashing import KeyIndex
from hanprep.llm.segments import SegmentEncoder, text_groups
from hanprep.sources.tables import read_table

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)


class MergeTable:
    """A model's pieces as arrays: symbols of characters, and ranked pairs."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        size = model.get_piece_size()
        pieces = {model.id_to_piece(i): i for i in range(size)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                          or model.is_unused(i))}
        self.bytes = np.full(256, -1, np.int32)
        for i in filter(model.is_byte, range(size)):
            self.bytes[int(model.id_to_piece(i)[1:-1], 16)] = i
        if (self.bytes < 0).any():
            raise ValueError("the model needs a piece for every byte")
        # A character that no piece consists of still takes part in merges.
        self.size = size
        self.symbols = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Segments hold plain spaces, which keeps most of them in one byte a character.
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        scores = sorted({-model.get_score(i) for i in pieces.values()})
        place = {score: rank for rank, score in enumerate(scores)}
        pairs: dict[int, tuple[int, int]] = {}

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part)]) if len(part) == 1 else pieces.get(part)

        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = place[-model.get_score(i)], i
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()] + [NO_PAIR], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [-1], np.int32)
        self.index = KeyIndex(self.keys)
        # A rank is steady if no pair made with its pieces is as good or better.
        best = np.full(size + 0x110000, NO_PAIR, np.int32)
        for side in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            np.minimum.at(best, side, self.ranks[:-1])
        self.steady = np.ones(len(scores), bool)
        own = self.ranks[:-1]
        np.logical_and.at(self.steady, own, best[self.merged[:-1]] > own)
        self.steady[[place[-model.get_score(i)] for p, i in pieces.items() if set(p) == {SPACE}]] = False
        self._find_segments(pieces)

    def _find_segments(self, pieces: dict[str, int]) -> None:
        """Learn from the pieces which places in a text no merge crosses."""
        longer = [p for p in pieces if len(p) > 1]
        self.whole_texts = any(SPACE in p.lstrip(SPACE) for p in longer)
        joined = set("".join(longer)) | {" "}
        self.alone = np.array([i < 128 and chr(i) not in joined for i in range(256)])
        # Spaces merge last and from the left, so a long run of them is a row
        # of the longest piece of spaces.
        run = max([len(p) for p in longer if set(p) == {SPACE}], default=1)
        self.parts = re.compile(f" {{{run}}}(?= {{{run + 1}}})| *[^ ]+| +").findall

    def cut(self, data: np.ndarray) -> np.ndarray:
        """Where segments begin: at spaces after something else, around lone characters."""
        if self.whole_texts:
            return np.zeros(len(data), bool)
        space, alone = data == ord(" "), self.alone[data]
        begins = space | alone
        begins[1:] &= ~space[:-1] | alone[1:]
        begins[1:] |= alone[:-1]
        return begins

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments one after another, and how many each has."""
        if self.whole_texts:
            return self.encode(segments)
        parts = [self.parts(segment) for segment in segments]
        ids, lengths = self.encode([part for found in parts for part in found])
        return ids, np.add.reduceat(lengths, np.cumsum([0] + [len(p) for p in parts[:-1]]))

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each segment by itself; ids and lengths as above."""
        codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        symbols = self.symbols[codes]
        owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            pair = np.full(len(symbols), len(self.keys))
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            pair[inside] = self.index.find(symbols[inside].astype(np.int64) << 32
                                           | symbols[inside + 1])
            rank = self.ranks[pair]
            lengths = np.diff(np.r_[first, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            ended = best == NO_PAIR
            if ended.any():
                done.append((owner[ended], symbols[ended]))
            hits = np.flatnonzero((rank == best) & ~ended)
            if len(hits):
                # Of hits in a row, which overlap, every second one merges.
                fresh = np.r_[True, (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)]
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
                leftmost = np.r_[True, np.diff(owner[hits]) != 0]
                hits = hits[np.where(self.steady[rank[hits]],
                                     (np.arange(len(hits)) - run) % 2 == 0, leftmost)]
                symbols[hits] = self.merged[pair[hits]]
            keep = ~ended
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(segments), np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(owner[order], symbols[order], len(segments))

    def _with_bytes(self, owner: np.ndarray, symbols: np.ndarray,
                    count: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by their bytes."""
        code = symbols - self.size
        width = np.where(code < 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
        ids = np.repeat(symbols, width)
        unknown = np.flatnonzero(code >= 0)
        if len(unknown):
            text = "".join(map(chr, code[unknown].tolist())).encode()
            ids[np.repeat(code >= 0, width)] = self.bytes[np.frombuffer(text, np.uint8)]
        return ids, np.bincount(owner, weights=width, minlength=count).astype(np.int64)


class SubwordTokenizer:
    """Encodes with a SentencePiece BPE model; made once in each task."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        table = MergeTable(self.model)
        self._encoder = SegmentEncoder(table.cut, table.encode_segments)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids with an end id after each text, and their number in each text."""
        ids, lengths = self._encoder(
            [self.model.normalize(t).replace(SPACE, " ") if t else "" for t in texts])
        return np.insert(ids, np.cumsum(lengths), self.model.eos_id()), lengths + 1

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        ends = np.cumsum(lengths)
        return [self.model.decode(ids[end - n:end].tolist())
                for end, n in zip(ends.tolist(), lengths.tolist())]


def _encoding(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SubwordTokenizer(model)
        for batch in batches:
            for start, texts in text_groups(t.as_py() for t in batch.column(1)):
                ids, lengths = tokenizer.encode(texts)
                bounds = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(start, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
                     pa.array(tokenizer.decode(ids, lengths))],
                    names=["document", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model: bytes, *keep: str) -> DataFrame:
    """Encode and decode the ``text`` of every row.

    Returns the columns named in ``keep``, ``ids`` (ending with the end id) and
    ``decoded``, the text that the ids stand for.
    """
    rows = docs.select(F.struct(*keep).alias("document"), "text")
    kept = rows.schema["document"].dataType.simpleString()
    return (rows.mapInArrow(_encoding(model), f"document {kept}, ids array<int>, decoded string")
            .select("document.*", "ids", "decoded"))


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, which travel to the tasks with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and decoded text by their number and digests."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return (encoded.withColumn("n_tokens", F.size("ids").cast("long"))
            .withColumn("ids_sha256", F.sha2(joined, 256))
            .withColumn("decoded_sha256", F.sha2("decoded", 256))
            .drop("ids", "decoded"))


def subword_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    docs = read_table(spark, base_dir, "documents")
    return token_digests(encode_texts(docs, read_model(), "doc_id"))
