"""Packing of tokenised documents into sequences of one length.

Documents are laid end to end and the line is cut every ``length`` tokens, so
only the last sequence has room left.  The first pass tokenises and gives each
document its place within its partition; prefix sums over the partitions'
totals turn that into a place on the whole line; the second pass cuts.  No
step needs more than one document at a time or one number per partition.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.storage import store

CACHED_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 12


class WordTokens:
    """Token ids of texts by a tokenizer file, as packed bytes.

    For tokenizers that drop white space and treat what stands between it on
    its own, so that each distinct word is tokenised once and looked up after
    that."""

    loaded: dict[str, WordTokens] = {}

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, tokenizer_file: str) -> WordTokens:
        """One instance for each Python worker, which keeps its words."""
        if tokenizer_file not in cls.loaded:
            cls.loaded[tokenizer_file] = cls(tokenizer_file)
        return cls.loaded[tokenizer_file]

    def learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            form = self.dtype.char
            self.words.update((w, struct.pack(f"<{len(ids)}{form}", *ids)) for w, ids in zip(some, (e.ids for e in found)))

    def encode(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # The tokenizer ignores case but for the names of special tokens.
        words = (data if b"<|" in data else data.lower()).split()
        if unknown := set(words).difference(self.words):
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                unknown = set(words)
            self.learn(list(unknown))
        return b"".join(map(self.words.__getitem__, words))


def _tokenise(tokenizer_file: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.of(tokenizer_file)
        end = np.array([end_id], tokens.dtype).tobytes()
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            packed = [tokens.encode(t) + end for t in batch.column(1).to_pylist()]
            counts = np.array([len(p) for p in packed], np.int64) // tokens.dtype.itemsize
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(packed), part, np.int32)),
                    pa.array(places),
                    pa.array(counts),
                    pa.array(packed, pa.binary()),
                ],
                names=["doc_id", "part", "place", "doc_tokens", "ids"],
            )

    return of_partition


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of each document between the multiples of ``length``."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, counts = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            pieces = (first + counts - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + number
            start = np.maximum(sequence * length, first[row])
            size = np.minimum((sequence + 1) * length, (first + counts)[row]) - start
            inside = start - first[row]
            packed = batch.column(3).to_pylist()
            width = [len(p) // int(n) for p, n in zip(packed, counts)]
            ids = [
                packed[r][a * width[r] : (a + n) * width[r]] for r, a, n in zip(row.tolist(), inside.tolist(), size.tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(inside),
                    pa.array(size),
                    pa.array(counts[row]),
                    pa.array(sequence),
                    pa.array(start - sequence * length),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return of_partition


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series, length: pd.Series) -> pd.Series:
    """CRC-32 of ``length`` packed token ids, taken as little-endian unsigned
    32-bit numbers."""
    return pd.Series(
        [zlib.crc32(np.frombuffer(p, f"<u{len(p) // n}").astype("<u4")) for p, n in zip(ids, length)], dtype="int64"
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the tokens of all documents into sequences of ``length``.

    One row per piece of a document: ``doc_id``; ``start``, the document's
    tokens before the piece; ``length``; ``doc_tokens``, with ``end_id``, which
    follows every document; ``sequence_id``; ``offset`` in that sequence; and
    ``ids``, the piece's token ids as little-endian unsigned numbers of
    ``len(ids) / length`` bytes.  All sequences but the last are full.  A null
    or blank text is its end token alone; repeated rows are packed each; other
    columns of ``docs`` are ignored; an empty table gives no rows.
    ``tokenizer_file`` names a file that every executor has."""
    tokens = store(
        docs.select(F.col(id_column).alias("doc_id"), text_column).mapInArrow(
            _tokenise(tokenizer_file, end_id),
            f"doc_id {docs.schema[id_column].dataType.simpleString()}, part int, place bigint, doc_tokens bigint, ids binary",
        ),
        "document-tokens",
    ).frame
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return (
        tokens.join(F.broadcast(bases), "part")
        .select("doc_id", (F.col("base") + F.col("place")).alias("first"), "doc_tokens", "ids")
        .mapInArrow(
            _cut(length),
            f"doc_id {docs.schema[id_column].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint,"
            " sequence_id bigint, offset bigint, ids binary",
        )
    )
