"""Byte-level BPE encoding and decoding by prefix tables.

Among the tokens that a string of bytes can end with, exactly one ends its BPE
encoding: the one that the encoding of the rest may stand before.  Whether two
tokens may stand side by side follows from the merges that make them.  So
one pass over a string finds the last token of every prefix, each from shorter
ones, and following the table back from the end gives the encoding.  An automaton
lists the tokens that end at each byte.  Bytes
appended later only lengthen the table, and an edit changes it from the edit on
until it agrees with the old one again.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from starloom.llm.recent import Recent

#: The pattern whose matches are encoded one by one.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 1 << 18
CACHED_PAIRS = 1 << 18


class Vocabulary:
    """Tokens and their ranks from a file with a base64 token and its rank on
    each line; the rank is also the token's id."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.table = pa.array([self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)], pa.binary())
        self.longest = max(map(len, self.ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode by merging the neighbours of lowest rank, again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks) + len(data)) for a, b in zip(parts, parts[1:])]
            first = min(range(len(ranks)), key=ranks.__getitem__)
            if parts[first] + parts[first + 1] not in self.ranks:
                break
            parts[first : first + 2] = [parts[first] + parts[first + 1]]
        return [self.ranks[p] for p in parts]

    def made_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``: twice itself for a single
        byte, none for a token that merging never gives."""
        if token not in self.halves:
            data = self.tokens[token]
            cuts = (
                (self.ranks[data[:i]], self.ranks[data[i:]])
                for i in range(1, len(data))
                if data[:i] in self.ranks and data[i:] in self.ranks
            )
            alone = (token, token) if len(data) == 1 else None
            self.halves[token] = next((c for c in cuts if self.merge(data) == [token] and self.side_by_side(*c, token)), alone)
        return self.halves[token]

    @lru_cache(CACHED_PAIRS)
    def side_by_side(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether two tokens can be neighbours in an encoding,
        or until the merge ``before``; -1 on the left stands for the start.

        Goes back through the merges on both sides of the border, latest first.
        The border stands if no two tokens that met there would have merged
        before the merge that came next; of equal merges the left one is first."""
        if before is None and not self.made_of(right):
            return False
        next_merge = len(self.ranks) if before is None else before
        while left >= 0:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < next_merge:
                return False
            (_, inner_left), (inner_right, _) = self.made_of(left), self.made_of(right)
            if inner_left != left and (left > right or inner_right == right):
                left, next_merge = inner_left, left
            elif inner_right != right:
                right, next_merge = inner_right, right + 1
            else:
                break
        return True

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds all tokens in a string of one character per byte, in the order
        in which they end."""
        automaton = ahocorasick.Automaton()
        for data, token in self.ranks.items():
            automaton.add_word(data.decode("latin-1"), (token, len(data)))
        automaton.make_automaton()
        return automaton


@dataclass
class PrefixTable:
    """``data`` and the last token of each of its prefixes, the empty one (-1)
    included."""

    vocabulary: Vocabulary
    data: bytes
    last: list[int]

    @classmethod
    def of(cls, vocabulary: Vocabulary, data: bytes) -> PrefixTable:
        table = cls(vocabulary, b"", [-1])
        table.append(data)
        return table

    def append(self, more: bytes) -> None:
        self.edit(len(self.data), len(self.data), more)

    def edit(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in the place of ``data[start:stop]``."""
        longest, old, moved = self.vocabulary.longest, self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, agreed = old[: start + 1], 0
        last, fits = self.last, self.vocabulary.side_by_side
        for at, (token, size) in self.vocabulary.endings.iter(self.data.decode("latin-1"), max(0, start - longest)):
            end = at + 1
            if end < len(last) or not fits(last[end - size], token):
                continue
            if end > len(last):
                break
            last.append(token)
            if end > start + len(new):
                agreed = agreed + 1 if token == old[end - moved] else 0
                if agreed > longest:
                    last += old[end - moved + 1 :]
                    return
        if len(last) <= len(self.data):
            raise ValueError("the vocabulary lacks a byte of the text")

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class PieceIds(Recent):
    """Packed 32-bit ids of the pieces of text seen lately."""

    def __init__(self, rank_file: str):
        super().__init__(self.ids_of, CACHED_PIECES)
        self.vocabulary = Vocabulary(rank_file)

    @staticmethod
    @lru_cache(2)
    def of(rank_file: str) -> PieceIds:
        """One instance for each Python worker, which keeps its pieces."""
        return PieceIds(rank_file)

    def ids_of(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = PrefixTable.of(self.vocabulary, data).ids() if whole is None else [whole]
        return np.array(ids, "<i4").tobytes()


SPLIT = regex.compile(SPLIT_PATTERN)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text column, without special tokens, as an array.

    Every match of ``SPLIT_PATTERN`` is encoded on its own; one that is a token
    itself gets that token.  Null and empty texts have no ids.  ``rank_file``
    names a file that every executor has."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def of_batch(texts: pa.Array) -> pa.Array:
        pieces = PieceIds.of(rank_file)
        packed = [b"".join(map(pieces.__getitem__, SPLIT.findall(t or ""))) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    # Else Spark encodes anew for every expression that uses the ids.
    return of_batch.asNondeterministic()(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; none for null."""

    @F.arrow_udf(BinaryType())
    def of_batch(arrays: pa.Array) -> pa.Array:
        tokens = PieceIds.of(rank_file).vocabulary.table.take(arrays.flatten())
        sizes = np.append(0, pc.fill_null(pc.list_value_length(arrays), 0).to_numpy())
        # The tokens of a row lie end to end already; only the borders change.
        ends = np.frombuffer(tokens.buffers()[1], "<i4")[np.cumsum(sizes)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(ends), tokens.buffers()[2]])

    return of_batch(ids)
