"""Resampling of documents towards a target distribution.

Every document's words and word pairs fall into hashed buckets.  A bucket's gain
says how much more frequent it is in the target texts than in the documents, and
a document's weight is the mean gain of what it holds.  Adding Gumbel noise to
the weights and taking the highest draws documents without replacement, each
with a chance that grows with its weight.

The sums are bit-sliced.  Plane p of a document has one bit per bucket: bit p of
that bucket's count.  The gains lie in planes of the same form.  The set bits
that two planes share, counted and scaled by both planes' powers of two, add up
to the exact sum of count times gain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.storage import store

BUCKETS = 10_000
#: Planes are padded to whole 64-bit words.
PLANE_BYTES = -(-BUCKETS // 64) * 8

# Digits, a to z and all bytes above ASCII form words, A to Z in lower case;
# every other byte separates them.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def planes_of(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bits of one whole number per bucket, as planes."""
    bits = np.zeros((count, PLANE_BYTES * 8), np.uint8)
    for plane in range(count):
        bits[plane, :BUCKETS] = values >> plane & 1
    return np.packbits(bits, axis=1)


def count_features(text: str | None) -> tuple[int, int, bytes]:
    """The words and features of a text and the planes of its bucket counts.
    Features are the words and the pairs of neighbouring words, repeats
    included."""
    words = (text or "").encode().translate(_WORDS).split()
    if not words:
        return 0, 0, b""
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    found = np.array([*single, *pairs], np.uint32)
    counts = np.bincount(found % BUCKETS, minlength=BUCKETS)
    return len(words), len(found), planes_of(counts, int(counts.max()).bit_length()).tobytes()


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [count_features(t) for t in batch.column(1).to_pylist()]
        columns = [pa.array([row[i] for row in counted], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_features", "planes"])


def features(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, words, features and planes of bucket counts."""
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(
        _count_rows, f"id {kind}, n_words bigint, n_features bigint, planes binary"
    )


def _sum_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(PLANE_BYTES * 8, np.int64)
    for batch in batches:
        for planes in batch.column(0).to_pylist():
            for plane in range(len(planes) // PLANE_BYTES):
                bits = np.unpackbits(np.frombuffer(planes, np.uint8, PLANE_BYTES, plane * PLANE_BYTES))
                totals += bits.astype(np.int64) << plane
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], names=["bucket", "features"])


def bucket_totals(counted: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket.  At most one number
    per bucket reaches the driver."""
    totals = np.zeros(BUCKETS, np.int64)
    summed = counted.select("planes").mapInArrow(_sum_planes, "bucket int, features bigint")
    for row in summed.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[row.bucket] = row.features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's share in the target over its
    share in the source, one feature more in every bucket of both, rounded
    down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ]
    )


def gain_sums(gains: np.ndarray) -> Callable[[Column], Column]:
    """A function of the planes column: the sum of count times gain."""
    width = int(np.abs(gains).max()).bit_length() + 1
    gain_planes = planes_of(gains, width).view(np.uint64)
    # Two's complement: the highest plane holds the sign and counts below zero.
    scale = 1 << np.arange(width)
    scale[-1] *= -1

    @F.pandas_udf(LongType())
    def of_batch(rows: pd.Series) -> pd.Series:
        sums = []
        for planes in rows:
            own = np.frombuffer(planes, np.uint64).reshape(-1, 1, PLANE_BYTES // 8)
            shared = np.bitwise_count(own & gain_planes).sum(axis=2, dtype=np.int64)
            sums.append(int((shared @ scale) @ (1 << np.arange(len(own)))))
        return pd.Series(sums, dtype="int64")

    return of_batch


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, the same for the same id."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(id_column.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words or more,
    so that they resemble the texts of ``target``.

    One row per document: ``id_column``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (the weight with noise) and ``rank``, from 1 in the
    order of the draw, null for documents that were not drawn.  Equal scores go
    by id.  Null and empty texts have no features and weight 0; they count as
    documents without words.  Repeated rows are drawn each; other columns are
    ignored; an empty ``docs`` gives no rows and an empty ``target`` favours
    rare features."""
    counted = store(features(docs, id_column, text_column), "bucket-planes").frame
    wanted = features(target.select(F.lit(0).alias("id"), text_column), "id", text_column)
    sums = gain_sums(bucket_gains(bucket_totals(counted), bucket_totals(wanted)))
    weight = F.when(F.col("n_features") > 0, F.floor(F.expr("total div n_features") - F.expr("int(total % n_features < 0)")))
    weighed = counted.withColumn("total", sums(F.col("planes"))).withColumn("weight", F.coalesce(weight, F.lit(0)))
    scored = store(
        weighed.select(
            "id", "n_words", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score")
        ),
        "importance-scores",
    ).frame
    # Scores are whole numbers between fixed bounds, however many documents
    # there are, and noise keeps any one of them rare.
    may_go = F.col("n_words") >= min_words
    at_score = scored.where(may_go).groupBy("score").agg(F.count("*").alias("documents"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = at_score.select(
        "score",
        F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("above"),
        F.floor(F.sum("documents").over(Window.partitionBy()) * percent / 100).alias("wanted"),
    )
    among_equals = F.row_number().over(Window.partitionBy("score", "may_go").orderBy("id"))
    place = F.col("above") + among_equals
    return (
        scored.withColumn("may_go", may_go)
        .join(F.broadcast(places), "score", "left")
        .withColumn("rank", F.when(F.col("may_go"), place))
        .select(
            F.col("id").alias(id_column),
            "n_words",
            "n_features",
            "weight",
            "score",
            F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).cast("bigint").alias("rank"),
        )
    )
