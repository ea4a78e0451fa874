"""Approximate nearest neighbours over shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them and
orders them along a Hilbert curve.  Vectors that are close are often close on
a curve, and seldom far apart on all of them.  The order of each curve is cut
into ranges; a query is compared with the vectors of its own range and those
beside it, and the results of all curves merge into one ranking by the exact
distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import store

CURVE_DIMENSIONS = 8
CURVE_BITS = 7
RANGES = 64
CELL_VECTORS = 8192
CELL_QUERIES = 32768


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of rows of ``bits``-bit coordinates.

    Goes from the highest bit down: what is left of each coordinate is
    mirrored or swapped into the frame of the sub-cube that the bits before
    have chosen, then the Gray code of the bits is undone."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for coordinate in x:
            keys = keys << 1 | (coordinate >> level & 1)
    return keys


@dataclass(frozen=True)
class Curves:
    """Projections, shifts and range limits, one of each per curve."""

    projections: np.ndarray
    shifts: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, ranges: int, seed: int = 11) -> Curves:
        """Fit scales and range limits to a sample of the vectors."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        width = min(CURVE_DIMENSIONS, dimension)
        columns: list[np.ndarray] = []
        while len(columns) < count:
            turned = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
            columns += [turned[:, i : i + width] for i in range(0, dimension - width + 1, width)]
        projections = np.stack(columns[:count])
        at = sample @ projections
        spread = np.maximum(at.std(axis=(1, 2)), 1e-30)
        # Four standard deviations to either side fill the grid but for the room to shift.
        projections = projections * ((1 << CURVE_BITS) / 9 / spread)[:, None, None]
        middle = (sample @ projections).mean(axis=1, keepdims=True)
        shifts = (1 << CURVE_BITS) * (4 + rng.random((count, 1, width))) / 9 - middle
        curves = cls(projections, shifts, np.zeros((count, 0)))
        steps = np.arange(1, ranges) / ranges
        return cls(projections, shifts, np.quantile(curves.keys(sample), steps, axis=1, method="nearest").T)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        grid = np.clip(vectors @ self.projections + self.shifts, 0, (1 << CURVE_BITS) - 1)
        return np.stack([hilbert_keys(cells, CURVE_BITS) for cells in grid])

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range of each vector on each curve."""
        return np.stack([np.searchsorted(limits, keys) for limits, keys in zip(self.limits, self.keys(vectors))], axis=1)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow array of lists of one length, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 1))
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _placed(curves: Curves) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to ``(id, vector)`` its range on each curve."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = curves.ranges(matrix(batch.column(1))).astype(np.int32)
                ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                ranges = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, ranges], names=["id", "vector", "ranges"])

    return of_partition


def _nearest(wanted: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a cell its ``wanted`` nearest vectors there."""

    def of_cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            ids, x = vectors["id"].to_numpy(), matrix(vectors["vector"])
            order = np.argsort(ids)
            ids, x = ids[order], x[order]
            lengths = (x * x).sum(1)
            query_ids, q = queries["query"].to_numpy(), matrix(queries["query_vector"])
            # The products only choose candidates; ties and order come from the differences.
            some = min(len(x), 2 * wanted + 16)
            for start in range(0, len(q), 256):
                block = q[start : start + 256]
                rough = lengths - 2 * block @ x.T
                near = np.sort(np.argpartition(rough, some - 1, axis=1)[:, :some], axis=1)
                exact = np.sqrt(((block[:, None, :] - x[near]) ** 2).sum(2))
                best = np.argsort(exact, axis=1, kind="stable")[:, :wanted]
                rows = np.repeat(query_ids[start : start + 256], best.shape[1])
                found.append((rows, ids[np.take_along_axis(near, best, 1)].ravel(), np.take_along_axis(exact, best, 1).ravel()))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query", "id", "distance"])

    return of_cell


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the length that
    most vectors have."""
    finite = vectors.where(
        F.col("id").isNotNull()
        & F.exists("vector", lambda v: v != 0)
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    )
    lengths = finite.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return finite.where(F.size("vector") == (lengths["length"] if lengths else 0))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    curves: int = 16,
    reach: int = 2,
    max_sample: int = 20_000,
) -> DataFrame:
    """``(query_id, rank, id, distance)``: for every row for which the SQL
    condition ``is_query`` on its ``id`` holds, its ``k`` nearest other rows by
    Euclidean distance, ties to the smaller id.

    Each curve is cut into 64 ranges of equal size, and a query meets the
    vectors at most ``reach`` ranges away on any of the ``curves``, so what it
    meets is a share of the rows that does not depend on their number.  Only
    where a range would hold no more than ``k`` vectors are there fewer.
    Scales and limits are fitted to at most ``max_sample`` vectors; every vector
    is indexed.  Equal vectors are searched once, whatever their number.

    Null and zero vectors, those with null or non-finite components or of an
    unusual length, and rows without an id take no part; a repeated row counts
    once.  An empty table gives no rows."""
    rows = usable(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")))
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = store(
        rows.withColumn("place", F.dense_rank().over(copies))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.collect_set("id").alias("members")),
        "distinct-vectors",
    ).frame
    query_ids = rows.where(is_query).select(F.col("id").alias("query_id"), "vector").distinct()
    asked = store(
        query_ids.join(distinct.select("vector", "id"), "vector").select("query_id", F.col("id").alias("query")), "queries"
    ).frame
    total, questions = distinct.count(), asked.select("query").distinct().count()
    ranges = max(1, min(RANGES, total // (k + 1)))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(max_sample).toArrow()
    if not total:
        empty = "query_id bigint, rank int, id bigint, distance double"
        return vectors.sparkSession.createDataFrame([], empty)
    fitted = Curves.fit(matrix(sample["vector"]), curves, ranges)
    element = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("id", "vector").mapInArrow(
        _placed(fitted), f"id bigint, vector {element}, ranges array<int>"
    )
    # A range too large for one task is cut into parts that every query of the range visits.
    vector_parts = -(-total // (ranges * CELL_VECTORS))
    query_parts = -(-questions * (2 * reach + 1) // (ranges * CELL_QUERIES))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    cell = ["curve", "range", "vector_part", "query_part"]
    stored = (
        placed.select("id", "vector", F.posexplode("ranges").alias("curve", "range"))
        .withColumn("vector_part", part(vector_parts))
        .withColumn("query_part", every(max(1, query_parts)))
    )
    looking = (
        placed.join(asked.select(F.col("query").alias("id")).distinct(), "id")
        .select("id", "vector", F.posexplode("ranges").alias("curve", "own"))
        .withColumn("range", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)))
        .where(F.col("range").between(0, ranges - 1))
        .withColumn("vector_part", every(vector_parts))
        .withColumn("query_part", part(max(1, query_parts)))
    )
    met = (
        looking.select(*cell, F.col("id").alias("query"), F.col("vector").alias("query_vector"))
        .groupBy(*cell)
        .cogroup(stored.select(*cell, "id", "vector").groupBy(*cell))
        .applyInArrow(_nearest(k + 1), "query bigint, id bigint, distance double")
    )
    closest = Window.partitionBy("query").orderBy("distance", "id")
    found = (
        met.groupBy("query", "id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= k + 1)
        .join(distinct.select("id", "members"), "id")
        .select("query", "distance", F.explode("members").alias("id"))
    )
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        asked.join(found, "query")
        .where("id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
