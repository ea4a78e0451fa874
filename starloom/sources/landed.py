"""Landed raw rows together with the ledger of their ingest batches.

An ingest batch is a file with one of its load times.  Landing writes one ledger
row for each, so a load learns what is new from a table as small as the number of
files, and then reads the raw rows of the new batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LandedFeed:
    """``rows`` of one feed, and ``batches`` with the columns ``file_name``,
    ``load_timestamp`` and ``rows_landed``."""

    rows: DataFrame
    batches: DataFrame

    @classmethod
    def without_ledger(cls, rows: DataFrame) -> LandedFeed:
        """A feed whose landing kept no ledger: two columns of all its rows are
        read to make one, each time the batches are asked for."""
        counted = rows.groupBy("file_name", "load_timestamp").agg(F.count(F.lit(1)).alias("rows_landed"))
        return cls(rows, counted)

    def where(self, condition: Column) -> LandedFeed:
        """The part of the feed whose file names and load times satisfy a
        condition."""
        return LandedFeed(self.rows.where(condition), self.batches.where(condition))

    def union(self, other: LandedFeed) -> LandedFeed:
        """Two parts of a feed that share no batch."""
        return LandedFeed(self.rows.unionByName(other.rows), self.batches.unionByName(other.batches))
