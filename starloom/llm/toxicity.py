"""Toxicity of documents by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits in place of
letters make no difference.  One Aho-Corasick automaton finds every entry of
the lexicon in one pass; entries inside an exception phrase do not count.  The
weights found, related to the length of the text, give the score.

The lexicon can be learned from labelled documents: word beginnings that
toxic documents have and others lack, and whole words where harmless ones begin
alike, with the words and pairs of words that only the others have as exceptions.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import labelled_sample

#: Signs that stand in for Latin letters: digits, symbols, Greek and Cyrillic letters of the same shape.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w",
}
FOLDED = str.maketrans(LOOK_ALIKES)
APART = re.compile(r"[^\w]+|_+")
SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 8


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, one at either end."""
    return f" {APART.sub(' ', (text or '').lower().translate(FOLDED)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """``weights`` of entries and ``exceptions``, all as folded text.

    A space at the start of an entry or exception asks for the beginning of a
    word, one at the end for its end.  ``slopes`` are the level, the weight
    found and the weight found per hundred words in a text's log-odds."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slopes: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for entry, weight in self.weights.items():
            if entry not in self.exceptions:
                found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.slopes)

    def hits(self, folded: str) -> list[tuple[int, int, float]]:
        """``(start, end, weight)`` of the entries outside exceptions; of those
        that begin together only the longest."""
        if not self.weights:
            return []
        longest, spared = {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                longest[start] = (end, weight)
        spared.sort()
        begins = [start for start, _ in spared]
        # How far the exceptions reach that begin up to each place.
        reach = [-1, *accumulate((end for _, end in spared), max)]
        return [
            (start, end, weight)
            for start, (end, weight) in longest.items()
            if end > reach[bisect_right(begins, start)]
        ]

    def measures(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the weight found and of that per hundred words."""
        folded = fold(text)
        found = sum(weight for _, _, weight in self.hits(folded))
        return float(np.log1p(found)), float(np.log1p(100 * found / max(folded.count(" ") - 1, 1)))

    def score(self, text: str | None) -> float:
        level, total, density = self.slopes
        found, dense = self.measures(text)
        return float(0.5 * (1 + np.tanh(0.5 * (level + total * found + density * dense))))


def word_parts(folded: str) -> set[str]:
    """Whole words from three letters on, and their beginnings of three to eight
    letters."""
    words = {word for word in folded.split() if len(word) >= SHORTEST_BEGINNING}
    beginnings = {
        f" {word[:size]}" for word in words for size in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1)
    }
    return beginnings | {f" {word} " for word in words}


def _counted(parts: Callable[[str], set[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part of a batch's texts, the toxic and other texts that have it."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic > 0].update(parts(fold(text)))
            names = list(counts[0] | counts[1])
            columns = [names, [counts[1][n] for n in names], [counts[0][n] for n in names]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["part", "toxic", "other"],
            )

    return of_partition


def _document_counts(sample: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    rows = sample.select("text", "label").mapInArrow(_counted(parts), "part string, toxic bigint, other bigint")
    return rows.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _fit_slopes(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, held to slopes of zero or more."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    ridge = np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        chance = 0.5 * (1 + np.tanh(0.5 * (x @ w)))
        slope = x.T @ (toxic - chance) - ridge @ w
        w = w + np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, slope)
        w[1:] = np.maximum(w[1:], 0)
    return tuple(map(float, w))


def _entries(telling: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weights of the shortest telling beginnings, and of telling words without
    one.  A beginning grows by a letter as long as nine tenths of its toxic
    documents have the longer one, so that it does not catch harmless words that
    begin alike."""
    longer: dict[str, str] = {}
    for part, (toxic, _) in telling.items():
        if part[-1] != " " and toxic > telling.get(longer.get(part[:-1]), (0, 0))[0]:
            longer[part[:-1]] = part
    weights = {}
    for part in telling:
        if any(part[:size] in telling for size in range(SHORTEST_BEGINNING + 1, len(part))):
            continue
        while part in longer and telling[longer[part]][0] >= 0.9 * telling[part][0]:
            part = longer[part]
        toxic, other = telling[part]
        weights[part] = float(np.log((toxic + 0.5) / (other + 0.5)))
    return weights


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    min_documents: int = 5,
    min_share: float = 0.8,
) -> Lexicon:
    """Learn a lexicon from at most ``max_labelled`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``label``, 1 for toxic documents and 0 for others.  An entry is a word or
    word beginning that at least ``min_documents`` toxic documents have, if they are
    ``min_share`` of all that have it and four standard deviations above what
    chance would give.  Words, and pairs of words, with an entry become
    exceptions if ``min_documents`` other documents have them and toxic ones no
    more than twice as often as chance would give.  Without toxic or without
    other documents the lexicon is empty and every score the same."""
    sample = labelled_sample(docs, labels, max_labelled)
    kinds = sample.frame.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count("*").alias("texts"))
    sizes = {r.toxic: r.texts for r in kinds.collect()}
    if len(sizes) < 2:
        sample.drop()
        return Lexicon({}, slopes=(20.0 if True in sizes else -20.0, 0.0, 0.0))
    usual = sizes[True] / (sizes[True] + sizes[False])
    telling = _document_counts(sample.frame, word_parts).where(
        f"""toxic >= {min_documents} and toxic >= {min_share} * (toxic + other)
        and toxic - {usual} * (toxic + other) >= 4 * sqrt({usual * (1 - usual)} * (toxic + other))"""
    )
    weights = _entries({r.part: (r.toxic, r.other) for r in telling.collect()})
    draft = Lexicon(weights)

    def phrases(folded: str) -> set[str]:
        """Words with an entry, alone and with the word before or after."""
        found = set()
        for start, end, _ in draft.hits(folded):
            stop = folded.index(" ", end + 1) if folded[end] != " " else end
            before = folded.rfind(" ", 0, start)
            after = folded.find(" ", stop + 1)
            found.add(folded[start : stop + 1])
            found.update(folded[a : b + 1] for a, b in ((before, stop), (start, after)) if a >= 0 and b >= 0)
        return found

    harmless = _document_counts(sample.frame, phrases).where(
        f"other >= {min_documents} and toxic <= {2 * usual} * (toxic + other)"
    )
    lexicon = Lexicon(weights, frozenset(r.part for r in harmless.collect()))

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.measures(t) for t in texts], dtype=object)

    rows = sample.frame.select(measures("text").alias("x"), (F.col("label") > 0).cast("double").alias("toxic")).collect()
    sample.drop()
    slopes = _fit_slopes(np.array([r.x for r in rows]), np.array([r.toxic for r in rows]))
    return Lexicon(lexicon.weights, lexicon.exceptions, slopes)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, replaced if it exists.

    Only the text counts.  Null, empty and blank texts have no entries and get
    the lexicon's lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text_column)))
