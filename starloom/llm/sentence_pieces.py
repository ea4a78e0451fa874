"""SentencePiece encoding and decoding that keeps source offsets.

Normalisation replaces the longest string that the model's compiled character
map knows at each place and notes, for every byte it writes, the source byte it
comes from.  Merging then joins characters into pieces by score, and each piece
is traced back through those notes to the bytes of the original text.

Where no piece of the vocabulary can cross, as before a word mark, a text is cut
into words, and each distinct word is merged once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from starloom.llm.recent import Recent

#: Stands for a space in pieces.
MARK = "▁"
CACHED_WORDS = 1 << 18


class CharacterMap:
    """The replacements that a model's normaliser makes, longest match first.

    The compiled form is the size of a double-array trie, the trie, and the
    replacements it points to, each closed by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        first = bytes(b for b in range(1, 256) if self.units and self._child(self._children(0), b) is not None)
        self.may_start = re.compile(b"[" + re.escape(first) + b"]") if first else None

    def _children(self, node: int) -> int:
        """Where the children of a node lie, to be combined with their byte."""
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 1 << 9) >> 6))

    def _child(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self.units) and self.units[node] & (1 << 31 | 0xFF) == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The end of the longest known string at ``start``, and its
        replacement."""
        found, children = None, self._children(0)
        for end in range(start, len(data)):
            node = self._child(children, data[end])
            if node is None:
                break
            children = self._children(node)
            if self.units[node] >> 8 & 1:
                found = end + 1, self.units[children] & (1 << 31) - 1
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(0, found[1])]

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """``data`` after all replacements, with the source of each byte."""
        written, sources, done, place = [], [], 0, 0
        while self.may_start and (start := self.may_start.search(data, place)):
            match = self.longest(data, start.start())
            if match is None:
                place = start.end()
                continue
            written += data[done : start.start()], match[1]
            sources += np.arange(done, start.start()), np.full(len(match[1]), start.start())
            done = place = match[0]
        if not done:
            return data, np.arange(len(data))
        return b"".join([*written, data[done:]]), np.concatenate([*sources, np.arange(done, len(data))])


class PieceModel:
    """A BPE model with byte pieces, from the library's model file."""

    def __init__(self, model: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        kind = ModelProto.SentencePiece
        kinds = {p.type for p in proto.pieces}
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or kind.BYTE not in kinds:
            raise ValueError("only BPE models with byte pieces are supported")
        if kinds & {kind.USER_DEFINED, kind.UNUSED} or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("user-defined and unused pieces and word marks at the end are not supported")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        self.ids = normal
        by_score = sorted(normal, key=lambda piece: (-proto.pieces[normal[piece]].score, normal[piece]))
        self.order = {piece: place for place, piece in enumerate(by_score)}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        single = {i: bytes([b]) for b, i in self.byte_ids.items()}
        silent = {i for i, p in enumerate(proto.pieces) if p.type == kind.CONTROL}
        known = [single.get(i, b"" if i in silent else p.piece.encode()) for i, p in enumerate(proto.pieces)]
        self.sizes = np.array([len(k) for k in known])
        known = [k.replace(MARK.encode(), b" ") for k in known]
        known = [" ⁇ ".encode() if p.type == kind.UNKNOWN else k for k, p in zip(known, proto.pieces)]
        self.map = CharacterMap(proto.normalizer_spec.precompiled_charsmap)
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.tidy = proto.normalizer_spec.remove_extra_whitespaces
        at_start = [k[k.startswith(b" ") :] for k in known] if self.prefix or self.tidy else known
        #: What each piece stands for within a text, then at the start of one.
        self.decoded = pa.array(known + at_start, pa.binary())
        self.words = self._words(normal)
        self.of_word = Recent(self.merge, CACHED_WORDS)

    @staticmethod
    @lru_cache(2)
    def of(model_file: str) -> PieceModel:
        """One instance for each Python worker, which keeps its words."""
        with open(model_file, "rb") as file:
            return PieceModel(file.read())

    @staticmethod
    def _words(pieces: Iterable[str]) -> re.Pattern[str]:
        """A pattern that cuts a text where no piece can cross: before word
        marks, and between letters and those signs that no piece has next to
        a letter."""
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            return re.compile(".+", re.DOTALL)
        by_letters = {c for p in pieces for pair in zip(p, p[1:]) if pair[0].isalpha() != pair[1].isalpha() for c in pair}
        known = {*map(chr, range(128)), *"".join(pieces)}
        signs = re.escape("".join(sorted(c for c in known - by_letters - {MARK} if not c.isalpha())))
        return re.compile(f"{MARK}*[^{MARK}{signs}]+|{MARK}*[{signs}]+|{MARK}+")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that pieces are made of, and for each of its bytes and for
        its end the source byte."""
        data = text.encode()
        written, sources = self.map.apply(data)
        spaces = np.frombuffer(written, np.uint8) == 32
        if self.tidy:
            kept = ~(spaces & np.append(True, spaces[:-1])) if len(spaces) else spaces
            if kept.any() and spaces[last := int(np.flatnonzero(kept)[-1])]:
                kept[last] = False
            written = np.frombuffer(written, np.uint8)[kept].tobytes()
            sources, spaces = sources[kept], spaces[kept]
        if not written:
            return "", np.zeros(1, np.int64)
        marked = written.decode().replace(" ", MARK)
        sources = np.repeat(sources, np.where(spaces, len(MARK.encode()), 1))
        if self.prefix:
            marked = MARK + marked
            sources = np.concatenate([np.full(len(MARK.encode()), sources[0]), sources])
        return marked, np.append(sources, len(data))

    def merge(self, word: str) -> bytes:
        """Packed ids of a normalised string: of all neighbours that form a
        piece, those with the best score join first, the leftmost of equals."""
        order, parts, end = self.order.get, list(word), len(word)
        # A place in the order and one in the word make one number, small where the word is short.
        bits = end.bit_length()
        mask = (1 << bits) - 1
        after, before = list(range(1, end + 1)), list(range(-1, end))
        places = map(order, map(add, parts, parts[1:]))
        queue = [place << bits | left for left, place in enumerate(places) if place is not None]
        heapify(queue)
        while queue:
            best = heappop(queue)
            place, left = best >> bits, best & mask
            right = after[left]
            # Neighbours that have joined others since then no longer match.
            if not parts[left] or right == end or order(parts[left] + parts[right]) != place:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = right = after[right]
            before[right] = left
            if right < end and (place := order(parts[left] + parts[right])) is not None:
                heappush(queue, place << bits | left)
            earlier = before[left]
            if earlier >= 0 and (place := order(parts[earlier] + parts[left])) is not None:
                heappush(queue, place << bits | earlier)
        found = []
        for part in filter(None, parts):
            if (known := self.ids.get(part)) is not None:
                found.append(known)
            else:
                found += map(self.byte_ids.__getitem__, part.encode())
        return pack(f"<{len(found)}i", *found)

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """Packed ids of a text and, for each, the source byte it ends before.
        A piece starts where the one before it ends."""
        marked, sources = self.normalise(text)
        packed = b"".join(map(self.of_word.__getitem__, self.words.findall(marked)))
        return packed, sources[np.cumsum(self.sizes[np.frombuffer(packed, "<i4")])]


def encode(text: Column, model_file: str) -> Column:
    """``ids`` and ``ends`` of a text's pieces, two arrays of one length.

    The pieces cover the bytes of the original text in order: piece i starts
    where piece i - 1 ends, the first at the start of the text or, where the
    model drops spaces, behind them.  No begin or end ids are added.  Null and
    empty texts have no pieces.  ``model_file`` names a file that every executor
    has."""

    @F.arrow_udf(StructType().add("ids", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType())))
    def of_batch(texts: pa.Array) -> pa.Array:
        model = PieceModel.of(model_file)
        coded = [model.encode(t or "") for t in texts.to_pylist()]
        borders = pa.array(np.cumsum([0, *(len(ends) for _, ends in coded)]), pa.int32())
        ids = pa.array(np.frombuffer(b"".join(packed for packed, _ in coded), "<i4"))
        ends = pa.array(np.concatenate([np.zeros(0), *(ends for _, ends in coded)]).astype("i4"))
        arrays = [pa.ListArray.from_arrays(borders, values) for values in (ids, ends)]
        return pa.StructArray.from_arrays(arrays, names=["ids", "ends"])

    # Else Spark encodes anew for every expression that uses the pieces.
    return of_batch.asNondeterministic()(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text, as UTF-8 bytes, that an array of piece ids stands for; none
    for null.  The space that encoding puts before a text is taken off."""

    @F.arrow_udf(BinaryType())
    def of_batch(arrays: pa.Array) -> pa.Array:
        model = PieceModel.of(model_file)
        counts = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        borders = np.append(0, np.cumsum(counts))
        flat = arrays.flatten().to_numpy().copy()
        flat[borders[:-1][counts > 0]] += len(model.decoded) // 2
        pieces = model.decoded.take(pa.array(flat))
        # The pieces of a row lie end to end already; only the borders change.
        ends = np.frombuffer(pieces.buffers()[1], "<i4")[borders]
        return pa.BinaryArray.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(ends), pieces.buffers()[2]])

    return of_batch(ids)
