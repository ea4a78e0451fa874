"""Data-quality profiles and per-file reconciliation of the landed feeds.

All of these are grouped aggregates with partial (map-side) aggregation, so a
hot key or a huge file collapses to one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import date_format_class, trim_spaces, whole_number
from starloom.operators.incremental import latest_valid
from starloom.operators.quality import clean, valid_rows
from starloom.specs import EntitySpec


def _count():
    return F.count(F.lit(1))


def load_metrics(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Raw, valid (before deduplication), rejected and staged row counts of
    one load over every landed row of a feed."""
    ok = spec.is_valid()
    staged = latest_valid(raw, spec).agg(_count()).scalar()
    return raw.agg(
        _count().alias("raw_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
    ).select(
        F.lit(spec.name).alias("entity"),
        "raw_rows",
        "valid_rows",
        "rejected_rows",
        staged.alias("staged_rows"),
    )


def ingest_history(raw: DataFrame, entity: str) -> DataFrame:
    """Rows and first/last load time per landed file."""
    return raw.groupBy("file_name").agg(
        _count().alias("rows"),
        F.min("load_timestamp").alias("first_load_timestamp"),
        F.max("load_timestamp").alias("last_load_timestamp"),
    ).select(F.lit(entity).alias("entity"), "*")


def file_reconciliation(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per landed file: raw, valid, rejected, staged rows and reject rate."""
    ok = spec.is_valid()
    per_file = raw.groupBy("file_name").agg(
        _count().alias("raw_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
    )
    staged = latest_valid(raw, spec).groupBy("file_name").agg(_count().alias("staged_rows"))
    return per_file.join(staged, "file_name", "left").select(
        F.lit(spec.name).alias("entity"),
        "file_name",
        "raw_rows",
        "valid_rows",
        "rejected_rows",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        (F.col("rejected_rows") / F.col("raw_rows")).cast("double").alias("reject_rate"),
    )


def daily_load_volume(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per load date: distinct files, raw rows and valid rows."""
    return raw.groupBy(F.to_date("load_timestamp").alias("load_date")).agg(
        F.count_distinct("file_name").alias("files"),
        _count().alias("raw_rows"),
        F.count_if(spec.is_valid()).alias("valid_rows"),
    ).select(F.lit(spec.name).alias("entity"), "*")


def repeated_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more
    than once, and the extra rows they hold."""
    groups = raw.groupBy(*raw.columns).agg(_count().alias("_n")).filter("_n > 1")
    return groups.agg(
        _count().alias("groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    ).select(F.lit(entity).alias("entity"), "groups", "extra_rows")


def id_text_collisions(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Typed ids of valid rows that arrive under two or more raw spellings."""
    return (
        valid_rows(raw, spec)
        .groupBy(whole_number(spec.key).alias("typed_id"))
        .agg(
            F.count_distinct(spec.key).alias("spellings"),
            _count().alias("rows"),
        )
        .filter(F.col("spellings") >= 2)
        .select(F.lit(spec.name).alias("entity"), "typed_id", "spellings", "rows")
    )


def order_date_formats(orders_raw: DataFrame) -> DataFrame:
    """Order-date texts counted by format class."""
    return orders_raw.groupBy(date_format_class("order_date").alias("format_class")).agg(
        _count().alias("rows")
    )


def region_values(customers_raw: DataFrame) -> DataFrame:
    """Each raw region spelling with its cleaned value and frequency."""
    return (
        customers_raw.groupBy(F.col("region").alias("raw_region"))
        .agg(_count().alias("rows"))
        .select(
            "raw_region",
            F.nullif(F.upper(trim_spaces("raw_region")), F.lit("")).alias("cleaned"),
            "rows",
        )
    )


def resend_conflicts(orders_raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Orders whose valid rows carry two or more distinct value tuples.

    Rows are shuffled once, by order; two distinct counts side by side would
    shuffle each row three times.  An order keeps a set of its load times, as
    many as there are loads."""
    rows = clean(orders_raw, spec).select("order_id", *spec.attributes, "load_timestamp").repartition("order_id")
    distinct = rows.groupBy("order_id", *spec.attributes, "load_timestamp").agg(F.lit(1).alias("_row")).drop("_row")
    per_version = distinct.groupBy("order_id", *spec.attributes).agg(F.collect_set("load_timestamp").alias("_times"))
    return (
        per_version.groupBy("order_id")
        .agg(_count().alias("versions"), F.array_distinct(F.flatten(F.collect_list("_times"))).alias("_times"))
        .filter(F.col("versions") >= 2)
        .select(
            "order_id",
            "versions",
            F.size("_times").cast("bigint").alias("loads"),
            F.array_min("_times").alias("first_load_timestamp"),
            F.array_max("_times").alias("last_load_timestamp"),
        )
    )


def load_lag_distribution(staged_orders: DataFrame) -> DataFrame:
    """Orders per whole-day lag between order date and landing date."""
    lag = F.datediff(F.to_date("load_timestamp"), F.col("order_date")).cast("int")
    return staged_orders.groupBy(lag.alias("lag_days")).agg(_count().alias("orders"))


def heavy_keys(valid_orders: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their share.

    The per-key counts are exact and combine map-side, so a key holding a
    third of all rows costs one partial row per task; the total is a scalar
    subquery over the (much smaller) per-key counts.
    """
    per_key = valid_orders.groupBy(whole_number(key).alias(key)).agg(_count().alias("_n"))
    total = per_key.agg(F.sum("_n")).scalar()
    return per_key.select(key, (F.col("_n") / total).cast("double").alias("share")).filter(
        F.col("share") >= F.lit(min_share)
    )


def rule_breakdown(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows breaking each validation rule of a feed (a row can break
    several), beside the rows rejected overall.  One pass over the raw rows;
    the per-rule counts are unpivoted into one row per rule."""
    counts = raw.agg(
        *[F.count_if(broken).alias(name) for name, broken in spec.broken_rules()],
        F.count_if(~spec.is_valid()).alias("_rejected"),
    )
    names = [name for name, _ in spec.broken_rules()]
    return counts.unpivot("_rejected", names, "rule", "rows").select(
        F.lit(spec.name).alias("entity"),
        "rule",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("_rejected").cast("bigint").alias("rejected_rows"),
    )


def unrecovered_ids(raw: DataFrame, spec: EntitySpec, orders: DataFrame) -> DataFrame:
    """Ids of a feed whose rows were all rejected, with the valid ``orders``
    (one row per order) that each keeps out of the facts; an order blocks
    itself.  Rows whose id is no number belong to no id."""
    ids = (
        raw.select(whole_number(spec.key).alias("natural_id"), spec.is_valid().alias("valid"), "load_timestamp")
        .filter(F.col("natural_id").isNotNull())
        .groupBy("natural_id")
        .agg(
            F.count_if("valid").alias("valid_rows"),
            F.count("*").alias("rejected_rows"),
            F.max("load_timestamp").alias("last_load_timestamp"),
        )
        .filter("valid_rows = 0")
    )
    if spec.key == "order_id":
        blocked = ids.withColumn("blocked_orders", F.lit(1).cast("bigint"))
    else:
        waiting = orders.groupBy(F.col(spec.key).alias("natural_id")).agg(F.count("*").alias("blocked_orders"))
        blocked = ids.join(waiting, "natural_id", "left").fillna(0, ["blocked_orders"])
    return blocked.select(
        F.lit(spec.name).alias("entity"), "natural_id", "rejected_rows", "last_load_timestamp", "blocked_orders"
    )
