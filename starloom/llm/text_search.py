"""Exact top-k search by BM25 over an inverted index in shards.

A shard is the index of a few thousand documents: for each term the documents
that have it and how often.  Weights rest on the whole collection's document
counts and mean length, so the results of the shards merge into the exact
ranking.  Within a shard, documents lie in blocks, and each term has a best
contribution per block.  As in block-max WAND, only where the best
contributions of a query's terms add up to the score of its k-th result so far
are documents scored at all; the blocks that promise most come first, and the
results found by a task raise the bar for its next shards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import store

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8192
SHARD_POSTINGS = 1 << 22
BLOCK_DOCUMENTS = 256
QUERY_TERMS = 1 << 20
WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")
#: Packed columns of a shard and their types.
SHARD = {"ids": "<i8", "lengths": "<i4", "terms": "<i8", "starts": "<i4", "documents": "<i4", "counts": "<i4"}


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a text's terms, which are its runs of letters and
    digits with A to Z in lower case, and how often each occurs."""
    counts = Counter(WORDS.findall((text or "").encode().lower()))
    terms = np.fromiter(map(xxhash.xxh3_64_intdigest, counts), "<u8", len(counts)).view("<i8")
    return terms, np.fromiter(counts.values(), "<i4", len(counts))


def _shard(ids: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    documents = np.repeat(np.arange(len(ids), dtype="<i4"), [len(t) for t, _ in found])
    terms, counts = (np.concatenate(side) for side in zip(*found))
    order = np.argsort(terms, kind="stable")
    terms, first = np.unique(terms[order], return_index=True)
    columns = {
        "ids": np.array(ids, "<i8"),
        "lengths": np.array([c.sum() for _, c in found], "<i4"),
        "terms": terms,
        "starts": np.append(first, len(order)).astype("<i4"),
        "documents": documents[order],
        "counts": counts[order],
    }
    return pa.RecordBatch.from_arrays([pa.array([columns[n].tobytes()], pa.binary()) for n in SHARD], names=list(SHARD))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, found, postings = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(number)
            found.append(term_counts(text))
            postings += len(found[-1][0])
            if len(ids) == SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield _shard(ids, found)
                ids, found, postings = [], [], 0
    if ids:
        yield _shard(ids, found)


def _unpacked(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for row in range(batch.num_rows):
        yield {n: np.frombuffer(batch.column(i)[row].as_buffer(), kind) for i, (n, kind) in enumerate(SHARD.items())}


def _shard_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in _unpacked(batch):
            sizes = np.diff(shard["starts"]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shard["terms"]), pa.array(sizes)], names=["term", "documents"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms, counts = term_counts(text)
            numbers = np.full(len(terms), number, np.int64)
            columns = [pa.array(numbers), pa.array(terms), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "term", "times"])


@dataclass(frozen=True)
class SearchIndex:
    """Stored shards and the statistics of the whole collection."""

    shards: DataFrame
    terms: DataFrame
    size: int
    mean_length: float


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SearchIndex:
    """Index every row that has an id.  Null and empty texts count as documents
    without terms; repeated rows count each."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), text_column).dropna(subset=["id"])
    shards = store(rows.mapInArrow(_shards, ", ".join(f"{n} binary" for n in SHARD)), "search-shards").frame
    parts = shards.mapInArrow(_shard_terms, "term bigint, documents bigint")
    terms = parts.groupBy("term").agg(F.sum("documents").alias("documents"))

    @F.pandas_udf("bigint")
    def words(lengths):
        return lengths.map(lambda packed: int(np.frombuffer(packed, SHARD["lengths"]).sum()))

    total = shards.agg(F.sum(F.length("ids") / 8).cast("bigint"), F.sum(words("lengths"))).first()
    size = total[0] or 0
    return SearchIndex(shards, store(terms, "search-terms").frame, size, max(1.0, (total[1] or 0) / max(1, size)))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions from each start to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxShard:
    """A shard with each posting's contribution and each term's best per block."""

    def __init__(self, shard: dict[str, np.ndarray], mean_length: float):
        self.ids, self.terms, self.starts = (shard[n] for n in ("ids", "terms", "starts"))
        self.documents = shard["documents"].astype(np.intp)
        counts, lengths = shard["counts"].astype(float), shard["lengths"][self.documents]
        self.parts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))
        blocks = self.documents // BLOCK_DOCUMENTS
        fresh = np.ones(len(blocks), bool)
        fresh[1:] = blocks[1:] != blocks[:-1]
        fresh[shard["starts"][:-1]] = True
        self.entry_starts = np.append(np.flatnonzero(fresh), len(blocks))
        self.entry_blocks = blocks[fresh]
        self.entry_best = np.maximum.reduceat(self.parts, self.entry_starts[:-1]) if len(blocks) else self.parts
        self.term_entries = np.searchsorted(self.entry_starts, shard["starts"])
        self.blocks = -(-len(self.ids) // BLOCK_DOCUMENTS)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """``scores`` and ``ids`` of a query's best documents so far, best
        first, with those of this shard taken in."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at, weights = at[known], weights[known]
        first, last = self.term_entries[at], self.term_entries[at + 1]
        if not len(at):
            return scores, ids
        entries, weight = _spans(first, last), np.repeat(weights, last - first)
        # Sums in another order may differ in the last digits.
        margin = 1 + 1e-9
        bound = margin * np.bincount(self.entry_blocks[entries], weight * self.entry_best[entries], self.blocks)
        best_first = np.argsort(-bound, kind="stable")
        # The most promising blocks raise the bar for the others.
        for blocks in np.split(best_first, [-(-self.blocks // 16)]):
            wanted = np.zeros(self.blocks, bool)
            wanted[blocks] = (bound[blocks] >= scores[-1]) & (bound[blocks] > 0)
            if wanted.any():
                scores, ids = self._taken_in(at, weights, entries, weight, wanted, scores, ids)
        return scores, ids

    def _taken_in(self, at, weights, entries, weight, wanted, scores, ids) -> tuple[np.ndarray, np.ndarray]:
        """The best documents with those of the wanted blocks taken in."""
        if 4 * wanted.sum() > self.blocks:
            # Whole lists are faster to read than most of their pieces.
            sizes = self.starts[at + 1] - self.starts[at]
            lists = [slice(a, b) for a, b in zip(self.starts[at].tolist(), self.starts[at + 1].tolist())]
            documents = np.concatenate([self.documents[own] for own in lists])
            gained = np.concatenate([self.parts[own] for own in lists]) * np.repeat(weights, sizes)
        else:
            inside = wanted[self.entry_blocks[entries]]
            a, b = self.entry_starts[entries[inside]], self.entry_starts[entries[inside] + 1]
            postings = _spans(a, b)
            documents, gained = self.documents[postings], np.repeat(weight[inside], b - a) * self.parts[postings]
        total = np.bincount(documents, gained, len(self.ids))
        better = np.flatnonzero((total >= scores[-1]) & (total > 0))
        better = better[wanted[better // BLOCK_DOCUMENTS]]
        wanted_results = len(scores)
        scores, ids = np.concatenate([scores, total[better]]), np.concatenate([ids, self.ids[better]])
        best = np.lexsort((ids, -scores))[:wanted_results]
        return scores[best], ids[best]


def _searched(queries, k: int, mean_length: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best documents of a task's shards for the broadcast queries."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, starts, terms, weights = queries.value
        scores, ids = np.zeros((len(numbers), k)), np.full((len(numbers), k), np.iinfo(np.int64).max)
        for batch in batches:
            for packed in _unpacked(batch):
                shard = BlockMaxShard(packed, mean_length)
                for i in range(len(numbers)):
                    own = slice(starts[i], starts[i + 1])
                    scores[i], ids[i] = shard.search(terms[own], weights[own], scores[i], ids[i])
        found = scores > 0
        columns = [np.repeat(numbers, found.sum(1)), ids[found], scores[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return of_partition


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` documents with the highest
    BM25 scores for every row of ``queries``, whose whole text is the query.

    A term counts as often as the query has it.  Equal scores rank by id;
    documents without any of the terms are not results, so a null or empty
    query has none.  Queries without an id take no part; of several with one
    id the smallest text counts.  Queries go to the shards in blocks of about
    ``QUERY_TERMS`` terms, each block in one pass over the index."""
    asked = (
        queries.select(F.col(id_column).cast("bigint").alias("query_id"), F.col(text_column).alias("text"))
        .dropna(subset=["query_id"])
        .groupBy("query_id")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_query_terms, "query_id bigint, term bigint, times int")
    )
    rarity = F.log1p((index.size - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = asked.join(index.terms, "term").select("query_id", "term", (F.col("times") * rarity).alias("weight"))
    weighted = store(weighted, "query-terms").frame
    blocks = -(-weighted.count() // QUERY_TERMS)
    spark, results = index.shards.sparkSession, []
    for block in range(max(1, blocks)):
        rows = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(max(1, blocks))) == block).toArrow()
        number, term, weight = (rows[c].to_numpy() for c in ("query_id", "term", "weight"))
        order = np.lexsort((term, number))
        numbers, starts = np.unique(number[order], return_index=True)
        sent = spark.sparkContext.broadcast((numbers, np.append(starts, len(order)), term[order], weight[order]))
        found = index.shards.mapInArrow(_searched(sent, k, index.mean_length), "query_id bigint, id bigint, score double")
        results.append(store(found, "search-results").frame)
        sent.unpersist()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
