"""Deduplication and change detection for incremental staging loads.

``latest_per_key`` keeps the newest version of each typed key.  It is a
``row_number`` window whose ranking ends in a full tie-break, so the same
version wins under any input order or partitioning; Catalyst turns the
``rn = 1`` filter into a partial ``WindowGroupLimit`` that trims each input
partition before the shuffle on the key.

``changed_rows`` and ``new_rows`` are anti-joins against what is already
staged: dimension feeds stage a version when its key is new or its cleaned
attributes differ (null-safe) from the *current* staged version; the order
feed stages an id only when it was never staged, so across runs the first
staged version of an order wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.quality import clean
from starloom.specs import EntitySpec

_RANK = "_version_rank"


def latest_per_key(df: DataFrame, key: str, ranking: list[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``ranking``."""
    w = Window.partitionBy(key).orderBy(*ranking)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_versions(typed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Newest version per typed key of already-cleaned rows."""
    return latest_per_key(typed, spec.key, spec.ranking())


def latest_valid(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Newest valid, cleaned version of every key in landed raw rows.  A newer
    invalid row never hides an older valid one, because invalid rows are
    removed before ranking."""
    return latest_versions(clean(raw, spec), spec)


def changed_rows(
    candidates: DataFrame, current: DataFrame, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    """Candidates whose key is absent from ``current`` or whose attributes
    differ from the current version, compared null-safely."""
    cur = current.select(key, *attributes).alias("cur")
    cand = candidates.alias("cand")
    cond = reduce(
        lambda acc, a: acc & F.col(f"cand.{a}").eqNullSafe(F.col(f"cur.{a}")),
        attributes,
        F.col(f"cand.{key}") == F.col(f"cur.{key}"),
    )
    return cand.join(cur, cond, "left_anti")


def new_rows(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Candidates whose key was never seen in ``existing``."""
    return candidates.join(existing.select(key), key, "left_anti")
