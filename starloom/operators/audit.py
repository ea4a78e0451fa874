"""Audit and reconciliation queries over the run log and the layers.

The run log holds one row per load step (four per daily run), so it grows
with the number of runs, never with the data.  Windows over the whole log
(``run_history``'s position) are therefore bounded; everything that touches
data tables is a partial-then-final aggregate.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ts_literal
from starloom.specs import CUSTOMERS, LAYER_ORDER, ORDERS, PRODUCTS

SUMMARY_TITLE = "Daily warehouse load summary"


def row_count(df: DataFrame, name: str, label: str = "table_name") -> DataFrame:
    """One row: the table's name and its row count (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), F.col("row_count").cast("bigint")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the named tables, one row each."""
    return union_all([row_count(df, name) for name, df in tables.items()])


def layer_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(entity, layer, row_count)`` for each (entity, layer) table."""
    return union_all(
        [
            row_count(df, entity, "entity").select(
                "entity", F.lit(layer).alias("layer"), "row_count"
            )
            for (entity, layer), df in tables.items()
        ]
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records counted by source table and reason."""
    return rejects.groupBy("source_table", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_count")
    )


def latest_runs(log: DataFrame) -> DataFrame:
    """The newest log row of each layer by ``end_time`` (ties broken by run
    id so the answer is stable)."""
    w = Window.partitionBy("layer_name").orderBy(F.col("end_time").desc(), F.col("run_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def run_history(log: DataFrame) -> DataFrame:
    """Every log row with ``position`` = 1 + rows with a later end time,
    newest first."""
    w = Window.orderBy(F.col("end_time").desc())
    return log.select(F.rank().over(w).cast("bigint").alias("position"), *log.columns).orderBy(
        "position", "run_id"
    )


def recent_steps(
    log: DataFrame,
    now: datetime,
    hours: int = 1,
    layers: tuple[str, ...] = LAYER_ORDER,
    limit: int = 20,
) -> DataFrame:
    """Steps of ``layers`` started in the ``hours`` before ``now``, newest
    first, at most ``limit``; ``position`` counts later-started rows."""
    cutoff = now - timedelta(hours=hours)
    top = (
        log.filter(
            F.col("layer_name").isin(list(layers))
            & (F.col("start_time") >= ts_literal(cutoff))
            & (F.col("start_time") <= ts_literal(now))
        )
        .orderBy(F.col("start_time").desc(), F.col("run_id").desc())
        .limit(limit)
    )
    w = Window.orderBy(F.col("start_time").desc())
    return top.select(
        F.rank().over(w).cast("bigint").alias("position"),
        "run_id",
        "layer_name",
        "status",
        "error_message",
        "start_time",
        "end_time",
    )


def layer_recent_runs(log: DataFrame, layer: str, limit: int = 10) -> DataFrame:
    """The last ``limit`` runs of one layer by start time, positions 1..n."""
    top = (
        log.filter(F.col("layer_name") == layer)
        .orderBy(F.col("start_time").desc(), F.col("run_id").desc())
        .limit(limit)
    )
    w = Window.orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "run_id",
        "status",
        "rows_processed",
        "rows_rejected",
        "error_message",
        "start_time",
        "end_time",
    )


def run_summary(log: DataFrame, title: str = SUMMARY_TITLE) -> DataFrame:
    """One row summarising the newest row of each layer: processed counts of
    the three staging layers, rejected orders, an overall status and the same
    as message text.  A missing layer or null count reports 0; the status is
    SUCCESS only when the newest row of all four layers succeeded."""
    latest = latest_runs(log)

    def processed(layer: str, column: str = "rows_processed") -> Column:
        value = F.max(F.when(F.col("layer_name") == layer, F.col(column)))
        return F.coalesce(value, F.lit(0)).cast("bigint")

    ok = F.count_if(F.col("layer_name").isin(list(LAYER_ORDER)) & (F.col("status") == "SUCCESS"))
    counts = latest.agg(
        processed(CUSTOMERS.layer_name).alias("customers_processed"),
        processed(PRODUCTS.layer_name).alias("products_processed"),
        processed(ORDERS.layer_name).alias("orders_processed"),
        processed(ORDERS.layer_name, "rows_rejected").alias("rejected_records"),
        F.when(ok == len(LAYER_ORDER), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
    )
    message = F.concat_ws(
        "\n",
        F.lit(title),
        F.lit(""),
        F.concat(F.lit("Customers Processed: "), F.col("customers_processed").cast("string")),
        F.concat(F.lit("Products Processed: "), F.col("products_processed").cast("string")),
        F.concat(F.lit("Orders Processed: "), F.col("orders_processed").cast("string")),
        F.concat(F.lit("Rejected Records: "), F.col("rejected_records").cast("string")),
        F.concat(F.lit("Pipeline Status: "), F.col("status")),
    )
    return counts.select("*", message.alias("message"))


def run_durations(log: DataFrame) -> DataFrame:
    """Per layer: steps, failed steps, mean and longest duration in seconds."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / F.lit(1e6)
    return log.groupBy("layer_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.avg(seconds).cast("double").alias("avg_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def failed_runs(log: DataFrame) -> DataFrame:
    """Failed steps with the end time of the same layer's next success.

    A range frame over each layer's rows ordered by end time finds the
    least later success without pairing every failure with every success.
    """
    micros = F.unix_micros(F.col("end_time").cast("timestamp"))
    later = (
        Window.partitionBy("layer_name")
        .orderBy(micros)
        .rangeBetween(1, Window.unboundedFollowing)
    )
    next_success = F.min(F.when(F.col("status") == "SUCCESS", F.col("end_time"))).over(later)
    return (
        log.withColumn("recovered_at", next_success)
        .filter(F.col("status") == "FAILED")
        .select("run_id", "layer_name", "error_message", "start_time", "end_time", "recovered_at")
    )


def run_chains(log: DataFrame) -> DataFrame:
    """The logged steps joined into whole runs.

    A run begins at each start time of the first layer and holds the steps up
    to the next; steps before the first begin form one run without a start.  It
    succeeded if every layer is there and every step did.  ``missed_days`` are
    the dates without a run since the one before.  The log has a few rows per
    run, so ordering it as a whole is cheap."""
    so_far = Window.orderBy("start_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.when(F.col("layer_name") == CUSTOMERS.layer_name, F.col("start_time"))
    failed = ~F.col("status").eqNullSafe(F.lit("SUCCESS"))
    runs = (
        log.withColumn("run_start", F.max(begins).over(so_far))
        .groupBy("run_start")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(failed).alias("failures"),
            F.size(F.array_intersect(F.collect_set("layer_name"), F.array(*map(F.lit, LAYER_ORDER)))).alias("layers"),
            F.min_by(F.when(failed, F.col("layer_name")), F.when(failed, F.struct("start_time", "layer_name"))).alias(
                "failed_layer"
            ),
            F.max("end_time").alias("last_end_time"),
        )
    )
    previous = F.lag("run_start").over(Window.orderBy(F.col("run_start").asc_nulls_first()))
    return runs.select(
        "run_start",
        "steps",
        F.when((F.col("failures") == 0) & (F.col("layers") == len(LAYER_ORDER)), "SUCCESS").otherwise("FAILED").alias("status"),
        "failed_layer",
        "last_end_time",
        F.greatest(F.datediff("run_start", previous) - 1, F.when(previous.isNotNull(), 0)).alias("missed_days"),
    )
