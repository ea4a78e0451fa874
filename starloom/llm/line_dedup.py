"""Removal of lines that many documents repeat: menus, notices, boilerplate.

What is known about lines is a small store of sorted runs.  A run holds line
hashes, each once, with the number of documents that have the line.  A new
batch of documents adds one run at level 0; when a level holds ``fanout`` runs
they merge into one run of the next level, so a line is rewritten only a few
times however many batches come.  Cleaning a batch joins its lines with the
merged runs and drops those that too many documents have.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from starloom.llm.storage import StoredTable, store


def line_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each line's key: the line without ASCII white space at
    its ends, A to Z in lower case.  Lines with an empty key get 0."""
    lines = (text or "").encode().lower().split(b"\n")
    hashes = (xxhash.xxh3_64_intdigest(key) if (key := line.strip()) else 0 for line in lines)
    return np.fromiter(hashes, np.uint64, len(lines)).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def distinct_lines(texts: pd.Series) -> pd.Series:
    """Hashes of a text's lines with a key, each once."""
    return pd.Series([(found := np.unique(line_hashes(t)))[found != 0] for t in texts], dtype=object)


@F.pandas_udf(StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType()))
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Texts without the lines whose hashes are in ``dropped``."""
    rows = []
    for text, hashes in zip(texts, dropped):
        text = text or ""
        if hashes is None or not len(hashes):
            rows.append((text, text.count("\n") + 1, 0))
            continue
        lines = text.split("\n")
        stay = ~np.isin(line_hashes(text), hashes)
        rows.append(("\n".join(line for line, keep in zip(lines, stay) if keep), len(lines), int((~stay).sum())))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


@dataclass
class LineRuns:
    """Levelled sorted runs of ``(line, documents)``."""

    fanout: int = 4
    levels: list[list[StoredTable]] = field(default_factory=list)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row per document and line hash, in column ``line``."""
        self._place(lines.groupBy("line").agg(F.count("*").alias("documents")), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        runs = self.levels[level]
        runs.append(store(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(runs) == self.fanout:
            self._place(self._merged(runs), level + 1)
            self.levels[level] = []
            for old in runs:
                old.drop()

    @staticmethod
    def _merged(runs: list[StoredTable]) -> DataFrame:
        rows = reduce(DataFrame.union, (r.frame for r in runs))
        return rows if len(runs) == 1 else rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def repeated(self, min_documents: int) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents have."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= min_documents).select("line")


def _text_key(text: Column) -> Column:
    """Equal for equal texts.  Should two texts ever share a key, both get the
    repeated lines of both, which changes neither."""
    return F.xxhash64(text)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    text_column: str = "text",
    batches: int = 4,
    runs: LineRuns | None = None,
) -> DataFrame:
    """``docs`` with two columns more, ``n_lines`` (before) and ``n_dropped``,
    and texts without the lines that at least ``min_documents`` rows have.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z; blank lines always stay, other lines stay joined as
    they were.  A null or empty text is one blank line and comes back empty.
    The rows are added to ``runs`` in ``batches`` parts, all before the first
    line is dropped; runs kept from earlier calls count as well.  Columns of
    ``docs`` that have the names of the new ones are replaced.  Each row counts
    as a document, also a repeated one."""
    runs = LineRuns() if runs is None else runs
    text = F.col(text_column)
    seen = store(
        docs.select(_text_key(text).alias("text_key"), F.explode(distinct_lines(text)).alias("line")), "document-lines"
    ).frame
    for batch in range(batches):
        runs.add(seen.where(F.pmod("text_key", F.lit(batches)) == batch))
    # Spark splits a frequent line or text in a join only if the other side is a plain table.
    repeated = store(runs.repeated(min_documents), "repeated-lines").frame
    dropped = store(
        seen.join(repeated, "line")
        .groupBy(F.col("text_key").alias("_text_key"))
        .agg(F.collect_set("line").alias("_dropped")),
        "dropped-lines",
    ).frame
    # One form of join at every size: disk use grows with the texts, without a jump
    # where the lines to drop become too many to broadcast.
    cleaned = (
        docs.withColumn("_text_key", _text_key(text))
        .join(dropped.hint("merge"), "_text_key", "left")
        .withColumn("_cleaned", without_lines(text, F.col("_dropped")))
    )
    kept = [
        F.col("_cleaned.text").alias(c) if c == text_column else F.col(c)
        for c in docs.columns
        if c not in ("n_lines", "n_dropped")
    ]
    return cleaned.select(*kept, "_cleaned.n_lines", "_cleaned.n_dropped")
