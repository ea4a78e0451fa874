"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import StoredTable, store


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> StoredTable:
    """``(text, label)`` of at most ``max_rows`` labelled documents.

    ``docs`` has the columns ``doc_id`` and ``text``, ``labels`` has ``doc_id``
    and ``label``.  The sample is the same for the same labels: it takes the
    ids whose hashes are smallest.  Rows without an id or a label are left out;
    of several labels for one id the highest counts.  The ids and labels, never
    more than ``max_rows``, are sent to all tasks."""
    known = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return store(docs.join(F.broadcast(known), "doc_id").select("text", "label"), "labelled-sample")
