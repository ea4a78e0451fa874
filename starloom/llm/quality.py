"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model: one weight for each hashed feature of a text gives its
position on a scale, and ordered thresholds cut the scale into grades.  From
the chance of each grade follow the expected grade and the chance of reaching
the grade that a selection asks for.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import labelled_sample

FEATURE_BITS = 16
PIECES = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[^a-z0-9\x80-\xff\s]+|\n")


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, values)`` of a text's hashed features.

    Features are the runs of letters, digits and other signs, weighted by the
    logarithm of their counts and scaled to length one, and steps of three
    measures: the number of pieces, the share of distinct ones and the share
    of the most frequent one."""
    counts = Counter(PIECES.findall((text or "").encode().lower()))
    total = sum(counts.values())
    values = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    values /= max(float(np.linalg.norm(values)), 1.0)
    measures = (
        f"pieces {total.bit_length()}",
        f"distinct {round(10 * len(counts) / max(total, 1))}",
        f"most frequent {round(20 * max(counts.values(), default=0) / max(total, 1))}",
    )
    names = [*counts, *(m.encode() for m in measures)]
    positions = np.fromiter(map(crc32, names), np.int64, len(names)) & ((1 << FEATURE_BITS) - 1)
    return positions, np.append(values, np.full(len(measures), 0.5, np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """``grades`` in ascending order, a threshold between each two, and the
    weights that all grades share."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """Chance of each grade but the lowest, or a higher one."""
        positions, values = text_features(text)
        return _sigmoid(float(self.weights[positions] @ values) - self.thresholds)


def fit_ordinal(
    grades: np.ndarray, positions: list[np.ndarray], values: list[np.ndarray], steps: int = 150, ridge: float = 1e-5
) -> OrdinalModel:
    """Fit thresholds and weights to sparse rows by gradient ascent (Adam).

    With no rows or a single grade the model has no thresholds and gives every
    text that grade, or 0."""
    levels, level = np.unique(grades, return_inverse=True)
    size = 1 << FEATURE_BITS
    if len(levels) < 2:
        return OrdinalModel(levels if len(levels) else np.zeros(1), np.zeros(0), np.zeros(size))
    row = np.repeat(np.arange(len(positions)), [len(p) for p in positions])
    column, value = np.concatenate(positions), np.concatenate(values).astype(np.float64)
    share = np.cumsum(np.bincount(level))[:-1] / len(level)
    start = np.log(share / (1 - share))
    # The first threshold, the logarithms of the gaps to the next, the weights.
    state = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3)), np.zeros(size)])
    cuts = len(levels) - 1
    speed, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        gaps = np.exp(state[1:cuts])
        thresholds = state[0] + np.append(0, np.cumsum(gaps))
        scale = np.bincount(row, value * state[cuts:][column], len(level))
        below = _sigmoid(np.append(thresholds, np.inf)[level] - scale)
        under = np.where(level > 0, _sigmoid(thresholds[np.maximum(level - 1, 0)] - scale), 0)
        chance = np.maximum(below - under, 1e-12)
        pull = np.bincount(level, below * (1 - below) / chance, cuts + 1)[:-1]
        pull -= np.bincount(level, under * (1 - under) / chance, cuts + 1)[1:]
        slope = np.concatenate(
            [
                [pull.sum()],
                np.cumsum(pull[::-1])[::-1][1:] * gaps,
                np.bincount(column, value * (below + under - 1)[row], size),
            ]
        ) / len(level)
        slope[cuts:] -= ridge * state[cuts:]
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        state += 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    thresholds = state[0] + np.append(0, np.cumsum(np.exp(state[1:cuts])))
    return OrdinalModel(levels, thresholds, state[cuts:])


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(1).cast(pa.float64()),
                pa.array([p.astype("<i4").tobytes() for p, _ in rows], pa.binary()),
                pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary()),
            ],
            names=["grade", "positions", "values"],
        )


def fit_quality(docs: DataFrame, ratings: DataFrame, max_rated: int = 20_000) -> OrdinalModel:
    """Fit the model to at most ``max_rated`` rated documents.

    ``docs`` has ``doc_id`` and ``text``; ``ratings`` has ``doc_id`` and
    ``label``, a number that is higher for better texts.  Only the hashed
    features of the sample reach the driver."""
    sample = labelled_sample(docs, ratings, max_rated)
    rows = sample.frame.select("text", "label").mapInArrow(_featurise, "grade double, positions binary, values binary")
    found = rows.toArrow()
    sample.drop()
    return fit_ordinal(
        found["grade"].to_numpy(),
        [np.frombuffer(p, "<i4") for p in found["positions"].to_pylist()],
        [np.frombuffer(v, "<f4") for v in found["values"].to_pylist()],
    )


def score_quality(
    docs: DataFrame, model: OrdinalModel, wanted_grade: float, min_chance: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` (the chance of
    ``wanted_grade`` or better) and ``selected`` (a chance of ``min_chance`` or
    more).

    Null and empty texts are scored as texts without features.  Columns that
    have the names of the new ones are replaced."""
    gaps = np.diff(model.grades)
    reached = int(np.searchsorted(model.grades, wanted_grade))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tails = model.tails(text)
            wanted = 1.0 if reached == 0 else float(tails[reached - 1]) if reached <= len(tails) else 0.0
            rows.append((float(model.grades[0] + tails @ gaps), wanted))
        return pd.DataFrame(rows, columns=["expected_grade", "tail_probability"])

    new = ("expected_grade", "tail_probability", "selected")
    return docs.withColumn("_score", score(F.col(text_column))).select(
        *(c for c in docs.columns if c not in new),
        "_score.*",
        (F.col("_score.tail_probability") >= min_chance).alias("selected"),
    )
