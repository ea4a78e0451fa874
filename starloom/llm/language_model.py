"""Scores of texts by a byte language model, prediction by partial matching.

The model is a trie of contexts of up to five bytes with the bytes that follow
them in the training texts.  A byte is predicted from the longest context; a
byte that never followed it costs an escape to the next shorter one, where the
bytes already ruled out no longer count.  Counts come from all training texts
and may outgrow any machine, so texts travel in chunks: a chunk names the
distinct strings of six bytes that it has, shards of the trie add up the counts
from all chunks and answer with probabilities, and the chunk adds these up for
each of its texts.  Counts of whole words take the same way, for a baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import store

ORDER = 5
#: Contexts up to this length are few enough to be sent to all tasks.
SHORT = 2
CHUNK_BYTES = 32 << 20
SLICE_BYTES = 2 << 20
#: A byte that no text has; it stands before the first byte of each text.
BEFORE = b"\xff"
END = b"\n"
END_KEY = np.uint64(xxhash.xxh3_64_intdigest(END))
GRAMS, WORDS = 0, 1


def coded(text: str | None) -> bytes:
    """What the model reads of a text: its words in lower case (A to Z) between
    single spaces, and an end."""
    return BEFORE * ORDER + b" ".join((text or "").encode().lower().split()) + END


def _chunk(number: int, rows: list[tuple[int | None, bool, bytes]]) -> pa.RecordBatch:
    """One row: training texts first, so that no slice mixes the two kinds."""
    rows = sorted(rows, key=lambda r: r[1])
    ids, held_out, bodies = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number], pa.int64()),
            pa.array([ids], pa.list_(pa.int64())),
            pa.array([held_out], pa.list_(pa.bool_())),
            pa.array([list(map(len, bodies))], pa.list_(pa.int64())),
            pa.array([zstandard.compress(b"".join(bodies), 1)], pa.binary()),
        ],
        names=["chunk", "ids", "held_out", "sizes", "body"],
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for i, held_out, text in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append((i, held_out, coded(text)))
            size += len(rows[-1][2])
            if size >= CHUNK_BYTES:
                yield _chunk(number, rows)
                number, rows, size = number + 1, [], 0
    if rows:
        yield _chunk(number, rows)


def _slices(chunk: dict) -> Iterator[tuple[slice, bool, bytes]]:
    """Runs of texts of a chunk, all held out or none: which, and their bytes."""
    body, start, first, size = zstandard.decompress(chunk["body"]), 0, 0, 0
    sizes, held_out = chunk["sizes"], chunk["held_out"]
    for i in range(len(sizes)):
        size += sizes[i]
        if size >= SLICE_BYTES or i + 1 == len(sizes) or held_out[i] != held_out[i + 1]:
            yield slice(first, i + 1), held_out[i], body[start : start + size]
            start, first, size = start + size, i + 1, 0


def grams(body: bytes) -> np.ndarray:
    """The bytes at each place with the five before, as one number; places
    before a text have the lowest byte 255."""
    values = np.frombuffer(body, np.uint8)
    found = np.zeros(len(values), np.uint64)
    for back in range(ORDER, -1, -1):
        found <<= np.uint64(8)
        found[back:] |= values[: len(values) - back]
    return found


def word_keys(body: bytes) -> np.ndarray:
    """Hashes of the words of coded texts, an end after each text."""
    words = body.replace(BEFORE, b"").replace(END, b" " + END + b" ").split(b" ")
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words if w), np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _shard_of(kind: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """Grams that share their last three context bytes lie together."""
    if kind == GRAMS:
        keys = (keys >> np.uint64(8) & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (keys % np.uint64(shards)).astype(np.int64)


def _seen(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct keys of each chunk with their counts in training texts, a
    row for each kind and shard."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            found: dict[int, list] = {GRAMS: [], WORDS: []}
            for _, held_out, body in _slices(chunk):
                places = grams(body)
                for kind, keys in ((GRAMS, places[places & np.uint64(255) != 255]), (WORDS, word_keys(body))):
                    keys, counts = _distinct(keys)
                    found[kind].append((keys, counts * (not held_out)))
            for kind, parts in found.items():
                keys, counts = _summed(*(np.concatenate(p) for p in zip(*parts)))
                shard = _shard_of(kind, keys, shards)
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(1, shards))
                columns = [
                    pa.array(np.full(shards, chunk["chunk"])),
                    pa.array(np.full(shards, kind, np.int32)),
                    pa.array(np.arange(shards, dtype=np.int32)),
                    pa.array([k.tobytes() for k in np.split(keys[order], cuts)], pa.binary()),
                    pa.array([c.astype("<u4").tobytes() for c in np.split(counts[order], cuts)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["chunk", "kind", "shard", "keys", "counts"])

    return of_partition


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the last three bytes of grams."""
    for batch in batches:
        for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            short = np.frombuffer(keys, np.uint64) & np.uint64((1 << 8 * (SHORT + 1)) - 1)
            short, counts = _summed(short, np.frombuffer(counts, "<u4").astype(np.int64))
            columns = [pa.array(short.astype(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "times"])


def _positions(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand among ``sorted_keys``, and which of them do."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def log_probabilities(
    asked: np.ndarray, keys: np.ndarray, counts: np.ndarray, short_keys: np.ndarray, short_counts: np.ndarray
) -> np.ndarray:
    """log10 of the chance of the last byte of each gram in ``asked`` after the
    others.

    ``keys`` and ``counts`` are the training counts of all grams that share
    three context bytes with one in ``asked``; the short ones hold those of the
    last three bytes of all grams.  A context of total n with d different bytes
    gives n / (n + d) to them by their counts and d / (n + d) to the escape,
    both without the bytes that the longer context has ruled out."""
    result, open_ = np.zeros(len(asked)), np.ones(len(asked), bool)
    longer = None
    for order in range(ORDER, -1, -1):
        source = (keys, counts) if order > SHORT else (short_keys, short_counts)
        known, times = _summed(source[0] & np.uint64((1 << 8 * (order + 1)) - 1), source[1])
        known, times = known[times > 0], times[times > 0].astype(float)
        context, sizes = _distinct(known >> np.uint64(8))
        totals = np.add.reduceat(times, np.cumsum(sizes) - sizes) if len(sizes) else times
        gram = asked & np.uint64((1 << 8 * (order + 1)) - 1)
        at, seen = _positions(context, gram >> np.uint64(8))
        total, kinds = np.zeros(len(asked)), np.zeros(len(asked))
        total[seen], kinds[seen] = totals[at[seen]], sizes[at[seen]]
        if longer is not None:
            longer_known, longer_context, longer_sizes, longer_at, longer_seen = longer
            inside, _ = _positions(known, longer_known & np.uint64((1 << 8 * (order + 1)) - 1))
            if len(longer_sizes):
                ruled_out = np.add.reduceat(times[inside], np.cumsum(longer_sizes) - longer_sizes)
                total[longer_seen] -= ruled_out[longer_at[longer_seen]]
                kinds[longer_seen] -= longer_sizes[longer_at[longer_seen]]
        at_gram, found = _positions(known, gram)
        now = open_ & (kinds > 0)
        hit, escape = now & found, now & ~found
        result[hit] += np.log10(times[at_gram[hit]] / (total[hit] + kinds[hit]))
        result[escape] += np.log10(kinds[escape] / (total[escape] + kinds[escape]))
        open_ &= ~hit
        longer = known, context, sizes, at, seen
    ruled_out = len(longer[0])
    result[open_] -= np.log10(256 - ruled_out)
    return result


def _answers(short_keys: np.ndarray, short_counts: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """For each chunk's keys in a shard the values: probabilities of grams,
    training counts of words.  Each row also has the shard's numbers of
    distinct and of all training words."""

    def of_shard(rows: pa.Table) -> pa.Table:
        kind = rows["kind"][0].as_py()
        parts = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        counts = [np.frombuffer(c, "<u4").astype(np.int64) for c in rows["counts"].to_pylist()]
        keys, counts = _summed(np.concatenate(parts), np.concatenate(counts))
        values = log_probabilities(keys, keys, counts, short_keys, short_counts) if kind == GRAMS else counts
        answers = [values[np.searchsorted(keys, part)].astype("<f4").tobytes() for part in parts]
        known, total = ((counts > 0).sum(), counts.sum()) if kind == WORDS else (0, 0)
        return pa.table(
            {
                "chunk": rows["chunk"],
                "kind": rows["kind"],
                "keys": rows["keys"],
                "values": pa.array(answers, pa.binary()),
                "known": pa.array(np.full(len(parts), known, np.int64)),
                "total": pa.array(np.full(len(parts), total, np.int64)),
            }
        )

    return of_shard


def _scored(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a chunk's texts from the answers to its keys."""
    tables = {}
    for kind in (GRAMS, WORDS):
        own = answers.filter(pc.equal(answers["kind"], kind))
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in own["keys"].to_pylist()])
        values = np.concatenate([np.frombuffer(v, "<f4") for v in own["values"].to_pylist()])
        order = np.argsort(keys)
        tables[kind] = keys[order], values[order].astype(float)
    known, total = (pc.sum(answers[c]).as_py() for c in ("known", "total"))
    (chunk,) = chunks.to_pylist()
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for texts, _, body in _slices(chunk):
        places, starts = grams(body), np.cumsum([0, *chunk["sizes"][texts]])[:-1]
        keys, values = tables[GRAMS]
        score = np.where(places & np.uint64(255) == 255, 0, values[np.searchsorted(keys, places) % len(keys)])
        words = word_keys(body)
        keys, values = tables[WORDS]
        times = values[np.searchsorted(keys, words)]
        first = np.append(0, np.flatnonzero(words == END_KEY)[:-1] + 1)
        base = np.add.reduceat(np.log10(times + 1), first)
        n_tokens = np.diff(np.append(first, len(words)))
        columns[0].append(n_tokens)
        columns[1].append(np.add.reduceat((times > 0).astype(np.int64), first))
        columns[2].append(base - n_tokens * np.log10(total + known + 1))
        columns[3].append(np.add.reduceat(score, starts))
    n_tokens, n_known, base, score = (np.concatenate(c) for c in columns)
    return pa.table(
        {
            "doc_id": pa.array(chunk["ids"], pa.int64()),
            "held_out": pa.array(chunk["held_out"]),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": np.full(len(score), total, np.int64),
            "base_score": base,
            "score": score,
        }
    )


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows for which ``held_out`` is false or null and score all.

    One row per row of ``docs``: ``doc_id``; ``held_out``; ``n_tokens``, words
    and one end; ``n_known``, those among the training tokens; ``train_tokens``,
    the number of these; ``base_score``, the log10 probability by counts of
    single tokens with one added to each; and ``score``, the log10 probability
    by the model.  Texts count as their words in lower case (A to Z) between
    single spaces.  A null or blank text is an end alone.  Without training rows
    every byte is equally likely.  An empty table gives no rows."""
    chunks = store(
        docs.select(F.col(id_column).cast("bigint"), F.coalesce(held_out, F.lit(False)), text_column).mapInArrow(
            _chunks, "chunk bigint, ids array<bigint>, held_out array<boolean>, sizes array<bigint>, body binary"
        ),
        "text-chunks",
    ).frame
    shards = max(16, chunks.count() // 2)
    seen = store(
        chunks.mapInArrow(_seen(shards), "chunk bigint, kind int, shard int, keys binary, counts binary"), "chunk-keys"
    ).frame
    short = (
        seen.where(F.col("kind") == GRAMS)
        .select("keys", "counts")
        .mapInArrow(_short_counts, "gram bigint, times bigint")
        .groupBy("gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    answers = seen.groupBy("kind", "shard").applyInArrow(
        _answers(short["gram"].to_numpy().astype(np.uint64), short["times"].to_numpy()),
        "chunk bigint, kind int, keys binary, values binary, known bigint, total bigint",
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            _scored,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
            " base_score double, score double",
        )
    )
