"""Validation, cleaning and quarantine of landed feed rows.

A landed row is judged by its entity's rule (one predicate, never null), so
that valid and rejected rows are exact complements: a row that breaks several
rules is rejected once, and no row is dropped silently.  Valid rows are typed
and tidied; invalid rows are kept untouched as a JSON object in the rejected
records with the entity's fixed source label and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.specs import EntitySpec

VALID_FLAG = "is_valid"


def validate(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every raw row, unchanged, plus a non-null ``is_valid`` flag."""
    return raw.withColumn(VALID_FLAG, spec.is_valid())


def valid_rows(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    return raw.filter(spec.is_valid())


def invalid_rows(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    return raw.filter(~spec.is_valid())


def conform(valid: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type and tidy valid rows; provenance columns are carried along."""
    return valid.select(*spec.typed(), "file_name", "load_timestamp")


def clean(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Typed rows of every valid raw row, repeats included.  Fields are
    parsed once: the rows are typed first and the rule is checked on the
    typed values, which accept exactly the rows the raw rule accepts."""
    return conform(raw, spec).filter(spec.typed_is_valid())


def raw_object(spec: EntitySpec) -> Column:
    """The untouched business fields as a JSON object text; null fields are
    left out, provenance columns are not included."""
    return F.to_json(F.struct(*[F.col(c) for c in spec.columns]))


def quarantine(invalid: DataFrame, spec: EntitySpec, rejected_at: Column) -> DataFrame:
    """Rejected-record rows for invalid raw rows: a fresh id, the source
    label, the raw fields as JSON, the fixed reason and the run time."""
    return invalid.select(
        F.expr("uuid()").alias("reject_id"),
        F.lit(spec.source_label).alias("source_table"),
        raw_object(spec).alias("raw_data"),
        F.lit(spec.reject_reason).alias("reject_reason"),
        rejected_at.alias("rejected_at"),
    )
