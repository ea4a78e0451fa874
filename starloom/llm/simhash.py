"""Near-duplicate documents by SimHash fingerprints.

Two texts that share most of their word shingles have 64-bit fingerprints that
differ in few bits.  Finding all pairs within ``max_distance`` bits uses the
pigeonring principle.  Cut the fingerprint into ``max_distance + 1`` segments
on a ring: some chain of consecutive segments stays, segment by segment,
within its share of the distance, so its first segment is equal, its first two
differ in at most one bit, its first three in at most two, and so on.  Equality
of the first segment and of one half of the second is an index key; the longer
chains prune what shares a key before the full comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import store

BITS = 64
SHINGLE_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
TILE_ROWS = 4096
FRONTIER_ROWS = 256


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text; 0 for a null, empty or blank one.

    A to Z count as lower case, words end at ASCII white space, and a text of
    fewer than ``shingle_words`` words is one shingle.  A bit is set when it is
    set in over half the shingle hashes, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = map(
        partial(xxhash.xxh64_intdigest, seed=SHINGLE_SEED),
        map(b" ".join, zip(*(words[i:] for i in range(width)))),
    )
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, total - start))
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def as_hex(value: Column) -> Column:
    """16 lower-case hexadecimal digits of a 64-bit number."""
    return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))


def segment_bounds(max_distance: int) -> list[int]:
    parts = max_distance + 1
    return [BITS * i // parts for i in range(parts + 1)]


def index_keys(value: Column, max_distance: int) -> Column:
    """Array of ``(position, half, bits)`` keys; fingerprints within
    ``max_distance`` bits share one or more of them."""
    bounds = segment_bounds(max_distance)
    parts = len(bounds) - 1

    def bits(low: int, high: int) -> Column:
        return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < BITS else -1))

    if parts == 1:
        return F.array(F.struct(F.lit(0).alias("position"), F.lit(0).alias("half"), value.alias("bits")))
    keys = []
    for i in range(parts):
        low, high = bounds[(i + 1) % parts], bounds[(i + 1) % parts + 1]
        middle = (low + high) // 2
        for half, (a, b) in enumerate(((low, middle), (middle, high))):
            both = F.shiftleft(bits(bounds[i], bounds[i + 1]), b - a).bitwiseOR(bits(a, b))
            keys.append(F.struct(F.lit(i).alias("position"), F.lit(half).alias("half"), both.alias("bits")))
    return F.array(*keys)


def chain_masks(position: int, max_distance: int) -> list[tuple[np.uint64, int]]:
    """``(mask, budget)`` of the chains that start at ``position``, shortest
    first; the last one is the whole fingerprint."""
    bounds = segment_bounds(max_distance)
    parts = len(bounds) - 1
    masks, mask = [], 0
    for length in range(1, parts + 1):
        i = (position + length - 1) % parts
        mask |= ((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i]
        masks.append((np.uint64(mask), length * max_distance // parts))
    return masks


def chain_links(left: np.ndarray, right: np.ndarray, masks: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Boolean matrix of the pairs whose chains all stay within budget."""
    different = left[:, None] ^ right[None, :]
    (first, budget), rest = masks[min(1, len(masks) - 1)], masks[2:]
    linked = np.bitwise_count(different & first) <= budget
    if rest:
        rows, columns = np.nonzero(linked)
        kept = different[rows, columns]
        for mask, budget in rest:
            within = np.bitwise_count(kept & mask) <= budget
            rows, columns, kept = rows[within], columns[within], kept[within]
        linked = np.zeros_like(linked)
        linked[rows, columns] = True
    return linked


def spanning_links(values: np.ndarray, position: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs of ``values``
    within reach of each other do, at most one per fingerprint.

    Grows each group from a few fingerprints at a time and compares them only
    with what no group has yet."""
    masks = chain_masks(position, max_distance)
    open_, sources, targets = values, [], []
    frontier = open_[:0]
    while len(open_):
        if not len(frontier):
            frontier, open_ = open_[:1], open_[1:]
        now, frontier = frontier[:FRONTIER_ROWS], frontier[FRONTIER_ROWS:]
        linked = chain_links(now, open_, masks)
        reached = linked.any(0)
        if reached.any():
            found = open_[reached]
            sources.append(now[linked[:, reached].argmax(0)])
            targets.append(found)
            frontier, open_ = np.concatenate([frontier, found]), open_[~reached]
    if not sources:
        return values[:0], values[:0]
    return np.concatenate(sources), np.concatenate(targets)


def _tile_links(max_distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each run of rows that share a tile; rows come sorted by tile."""

    def links(tile: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero(np.any(tile[1:] != tile[:-1], axis=1)) + 1
        starts, ends = np.r_[0, edge], np.r_[edge, len(tile)]
        found = [
            spanning_links(np.unique(values[a:b]), int(tile[a, 0]), max_distance)
            for a, b in zip(starts, ends)
            if b - a > 1
        ]
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, values = np.empty((0, 5), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            tile = np.concatenate([tile, np.stack(columns[:5], axis=1)])
            values = np.concatenate([values, columns[5].view(np.uint64)])
            if len(tile):
                last = np.flatnonzero(np.any(tile != tile[-1], axis=1))
                whole = last[-1] + 1 if len(last) else 0
                if whole:
                    yield from links(tile[:whole], values[:whole])
                    tile, values = tile[whole:], values[whole:]
        if len(tile):
            yield from links(tile, values)

    return of_partition


def near_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(a, b)`` links between the distinct 64-bit numbers in the only column
    of ``fingerprints``: as a graph they connect what pairs within
    ``max_distance`` bits connect, without listing all pairs.

    A key that over ``TILE_ROWS`` fingerprints share is cut into tiles, one for
    each two of its parts, so that no task holds a large group."""
    column = fingerprints.columns[0]
    keyed = fingerprints.select(
        F.col(column).alias("value"), F.explode(index_keys(F.col(column), max_distance)).alias("key")
    ).select("key.*", "value")
    key = ["position", "half", "bits"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    tiles = (
        keyed.join(shared, key)
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*key, F.least("own", "partner").alias("first"), F.greatest("own", "partner").alias("second"), "value")
    )
    tile = [*key, "first", "second"]
    return (
        tiles.repartition(*tile)
        .sortWithinPartitions(*tile)
        .mapInArrow(_tile_links(max_distance), "a bigint, b bigint")
        .distinct()
    )


def near_groups(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(fingerprint, group_root, group_id)`` for every distinct fingerprint of
    the rows ``(doc_id, fingerprint)``.

    ``group_root`` is the smallest fingerprint that can be reached over steps
    of at most ``max_distance`` bits, ``group_id`` the smallest ``doc_id`` of
    its documents (null if none of them has an id)."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    ).frame
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_root")
    )
    smallest = rooted.groupBy("group_root").agg(F.min("first_id").alias("group_id"))
    return rooted.join(smallest, "group_root").select("fingerprint", "group_root", "group_id")


def _document_prints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    prints = docs.select(
        F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    )
    return store(prints, "fingerprints").frame


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``(doc_id, fingerprint, group_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``group_id`` is the smallest id reachable over such links.  Null,
    empty and blank texts have fingerprint 0 and are linked like any others.
    Repeated rows stay; rows without an id get a group but never name it.
    Other columns of ``docs`` are ignored; an empty table gives an empty one."""
    prints = _document_prints(docs, id_column, text_column, shingle_words)
    groups = near_groups(prints, max_distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "group_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id, ties by text.  Columns stay as they are; a row without an id
    stays only if no row of its group has one."""
    groups = near_groups(_document_prints(docs, id_column, text_column, shingle_words), max_distance)
    roots = groups.select(F.col("fingerprint").alias("_print"), F.col("group_root").alias("_root"))
    first = Window.partitionBy("_root").orderBy(F.col(id_column).asc_nulls_last(), F.col(text_column))
    return (
        docs.withColumn("_print", fingerprint(F.col(text_column), shingle_words))
        .join(roots, "_print")
        .withColumn("_rank", F.row_number().over(first))
        .where("_rank = 1")
        .select(*docs.columns)
    )
