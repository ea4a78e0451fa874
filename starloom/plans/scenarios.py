"""Queries that run the load jobs into a fresh warehouse and report on it.

Each function builds a new warehouse under the session's shared scratch
folder, runs one or more daily loads over the landed tables (all rows, or the
rows before and after a split time), and returns a lazy DataFrame over the
written tables.  These exercise the real write path: batch tracking, run
commits through the log, dimension snapshots and append-only facts.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from starloom.functions import ts_literal
from starloom.operators.audit import union_all
from starloom.operators.compare import differing_rows, side_by_side
from starloom.operators.dimensional import sales_report, waiting_orders
from starloom.plans import replay
from starloom.plans.jobs import (
    PipelineRun,
    StepFailed,
    load_core,
    load_staging,
    run_pipeline,
    system_clock,
)
from starloom.plans.model import OneRunStar
from starloom.plans.queries import SPLIT_TIME, raw_tables
from starloom.sources.landed import LandedFeed
from starloom.sources.local import local_table
from starloom.sources.tables import (
    FACT_TABLE,
    LOG_TABLE,
    PACKED_TABLE,
    REJECTS_TABLE,
    VERSIONS_TABLE,
    Warehouse,
    scratch_root,
    written,
)
from starloom.specs import (
    CORE_LAYER,
    CUSTOMERS,
    ENTITIES,
    FACT_SCHEMA,
    LOG_SCHEMA,
    ORDERS,
    PRODUCTS,
    REJECT_SCHEMA,
    EntitySpec,
    dimension_schema,
)


class InjectedFailure(RuntimeError):
    """Raised on purpose by failure drills."""


def landed_feeds(spark: SparkSession, tables_dir: str) -> dict[str, LandedFeed]:
    """The landed tables of a folder, with a ledger of their batches that is
    made once, in the session's scratch folder, for all loads to come."""
    root = f"{scratch_root(spark)}/landed-batches-{uuid.uuid4().hex}"
    feeds = {}
    for name, rows in raw_tables(spark, tables_dir).items():
        batches = LandedFeed.without_ledger(rows).batches
        batches.write.parquet(f"{root}/{name}")
        feeds[name] = LandedFeed(rows, spark.read.schema(batches.schema).parquet(f"{root}/{name}"))
    return feeds


def _before_split(feeds: dict[str, LandedFeed]) -> dict[str, LandedFeed]:
    return {name: feed.where(F.col("load_timestamp") < ts_literal(SPLIT_TIME)) for name, feed in feeds.items()}


def _only(feeds: dict[str, LandedFeed], keep: tuple[str, ...]) -> dict[str, LandedFeed]:
    return {name: feed if name in keep else feed.where(F.lit(False)) for name, feed in feeds.items()}


def _one_run(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, PipelineRun]:
    wh = Warehouse.fresh(spark)
    run = run_pipeline(wh, raw_tables(spark, tables_dir), system_clock)
    return wh, run


def committed_facts(wh: Warehouse) -> DataFrame:
    return wh.read_committed(FACT_TABLE, FACT_SCHEMA)


def report_of(wh: Warehouse) -> DataFrame:
    return sales_report(committed_facts(wh), wh.dimension(CUSTOMERS), wh.dimension(PRODUCTS))


def create_report_view(wh: Warehouse, name: str = "sales_report") -> None:
    """Name the sales report of a loaded warehouse in the session.  The view
    finds the committed facts and dimension snapshots whenever it is read, so
    it also shows what later runs load or pack."""
    wh.prepare_packing(((FACT_TABLE, FACT_SCHEMA), (LOG_TABLE, LOG_SCHEMA)))
    files = lambda table: f"parquet.`{wh.path(table)}`"
    current = lambda table: (
        f"(SELECT * FROM {files(table)} WHERE run_id = (SELECT max_by(snapshot_run_id, version)"
        f" FROM {files(VERSIONS_TABLE)} WHERE table_name = '{table}'))"
    )
    committed = " UNION ".join(
        f"SELECT run_id FROM {files(log)} WHERE status = 'SUCCESS' AND layer_name = '{CORE_LAYER}'"
        for log in (LOG_TABLE, f"{LOG_TABLE}_packed")
    )
    columns = "order_id, customer_key, product_key, order_date, quantity, sales_amount, run_id"
    packed = f"""SELECT run_id, max_by(folder, version) AS folder FROM {files(PACKED_TABLE)}
        WHERE table_name = '{FACT_TABLE}' GROUP BY run_id"""
    wh.spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH packed AS ({packed}),
        facts AS (
            SELECT {columns} FROM {files(FACT_TABLE)} WHERE run_id NOT IN (SELECT run_id FROM packed)
            UNION ALL
            SELECT {columns} FROM {files(FACT_TABLE + "_packed")} LEFT SEMI JOIN packed USING (run_id, folder)
        )
        SELECT f.order_id, f.order_date, c.customer_id, c.customer_name, c.region,
               p.product_id, p.product_name, p.category, f.quantity, f.sales_amount
        FROM (SELECT * FROM facts WHERE run_id IN ({committed})) f
        JOIN {current(CUSTOMERS.dimension.table)} c ON f.customer_key = c.customer_key
        JOIN {current(PRODUCTS.dimension.table)} p ON f.product_key = p.product_key"""
    )


def staged_of(wh: Warehouse, spec: EntitySpec) -> DataFrame:
    return wh.read_committed(spec.staging_table, spec.staged_schema)


# ---- one run ---------------------------------------------------------------------
def daily_run_end_to_end(spark, tables_dir):
    wh, _ = _one_run(spark, tables_dir)
    return report_of(wh)


def sales_report_query(spark, tables_dir):
    wh, _ = _one_run(spark, tables_dir)
    create_report_view(wh)
    return report_of(wh)


def load_core_query(spark, tables_dir):
    wh, _ = _one_run(spark, tables_dir)
    return committed_facts(wh)


def run_log_rows(spark, tables_dir):
    wh, _ = _one_run(spark, tables_dir)
    return wh.log()


def _staging_only(spark, tables_dir, spec: EntitySpec):
    wh = Warehouse.fresh(spark)
    load_staging(wh, spec, raw_tables(spark, tables_dir)[spec.name], system_clock)
    return staged_of(wh, spec)


def load_customers_staging(spark, tables_dir):
    return _staging_only(spark, tables_dir, CUSTOMERS)


def load_products_staging(spark, tables_dir):
    return _staging_only(spark, tables_dir, PRODUCTS)


def load_orders_staging(spark, tables_dir):
    return _staging_only(spark, tables_dir, ORDERS)


def integrity_checks(wh: Warehouse) -> DataFrame:
    """Key and reference checks of the star schema; each must find 0."""
    spark = wh.spark
    dim_c, dim_p = wh.dimension(CUSTOMERS), wh.dimension(PRODUCTS)
    facts = committed_facts(wh)
    staged_orders = staged_of(wh, ORDERS)

    def duplicated(df: DataFrame, column: str):
        return df.groupBy(column).count().filter("count > 1").agg(F.count(F.lit(1))).scalar()

    def orphans(key: str, dim: DataFrame):
        return facts.join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1))).scalar()

    def n(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    pending = staged_orders.join(facts.select("order_id"), "order_id", "left_anti")
    waiting = waiting_orders(pending, dim_c, dim_p)
    checks = [
        ("dim_customer_duplicate_ids", duplicated(dim_c, "customer_id")),
        ("dim_product_duplicate_ids", duplicated(dim_p, "product_id")),
        ("dim_customer_duplicate_keys", duplicated(dim_c, "customer_key")),
        ("dim_product_duplicate_keys", duplicated(dim_p, "product_key")),
        ("fact_duplicate_order_ids", duplicated(facts, "order_id")),
        ("fact_orphan_customer_keys", orphans("customer_key", dim_c)),
        ("fact_orphan_product_keys", orphans("product_key", dim_p)),
        ("report_fact_count_gap", F.abs(n(report_of(wh)) - n(facts))),
        ("staged_not_accounted", n(staged_orders) - n(facts) - n(waiting)),
    ]
    one = spark.range(1)
    return union_all(
        [one.select(F.lit(name).alias("check_name"), value.cast("bigint").alias("violations")) for name, value in checks]
    )


def star_integrity_check(spark, tables_dir):
    wh, _ = _one_run(spark, tables_dir)
    return integrity_checks(wh)


# ---- two runs ------------------------------------------------------------------------
def _two_runs(spark, tables_dir, keep=("customers", "products", "orders"), between=None):
    feeds = _only(landed_feeds(spark, tables_dir), keep)
    wh = Warehouse.fresh(spark)
    first = run_pipeline(wh, _before_split(feeds), system_clock)
    if between is not None:
        between(wh)
    second = run_pipeline(wh, feeds, system_clock)
    return wh, first, second


def _dimension_upsert(spark, tables_dir, spec: EntitySpec):
    wh, _, _ = _two_runs(spark, tables_dir, keep=(spec.name,))
    return wh.dimension(spec)


def dim_customer_upsert(spark, tables_dir):
    return _dimension_upsert(spark, tables_dir, CUSTOMERS)


def dim_product_upsert(spark, tables_dir):
    return _dimension_upsert(spark, tables_dir, PRODUCTS)


def surrogate_key_stability(spark, tables_dir):
    first = {}

    def note_snapshots(wh: Warehouse) -> None:
        first.update({e.name: wh.current_version(e.dimension.table)[1] for e in (CUSTOMERS, PRODUCTS)})

    wh, _, _ = _two_runs(spark, tables_dir, ("customers", "products"), note_snapshots)
    parts = []
    for label, spec in (("customer", CUSTOMERS), ("product", PRODUCTS)):
        d = spec.dimension
        schema = dimension_schema(spec)
        run1 = spark.read.schema(schema).parquet(f"{wh.path(d.table)}/run_id={first[spec.name]}")
        final = wh.dimension(spec)
        parts.append(
            final.select(F.col(spec.key).alias("natural_id"), F.col(d.surrogate_key).alias("key_run2"))
            .join(
                run1.select(F.col(spec.key).alias("natural_id"), F.col(d.surrogate_key).alias("key_run1")),
                "natural_id",
                "left",
            )
            .select(F.lit(label).alias("entity"), "natural_id", "key_run1", "key_run2")
        )
    return union_all(parts)


def fact_order_append(spark, tables_dir):
    wh, first, second = _two_runs(spark, tables_dir)
    run_of = {first.results[-1].run_id: 1, second.results[-1].run_id: 2}
    parts = [
        wh.read_runs(FACT_TABLE, FACT_SCHEMA, [run_id]).withColumn("inserted_in_run", F.lit(n))
        for run_id, n in run_of.items()
    ]
    return union_all(parts).select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "sales_amount", "inserted_in_run"
    )


def second_run_new_batches_only(spark, tables_dir):
    wh, _, second = _two_runs(spark, tables_dir)
    ids = [r.run_id for r in second.results]
    return wh.log().filter(F.col("run_id").isin(ids)).select(
        "layer_name", "status", "rows_processed", "rows_rejected"
    )


_RUN_ROW = StructType(
    [
        StructField("run_number", IntegerType()),
        StructField("run_id", StringType()),
    ]
)


def full_rescan_run(spark, tables_dir):
    raw = landed_feeds(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    runs = [run_pipeline(wh, raw, system_clock, full_rescan=True) for _ in range(2)]
    numbering = local_table(
        spark, [(i + 1, r.run_id) for i, run in enumerate(runs) for r in run.results], _RUN_ROW
    )
    return wh.log().join(F.broadcast(numbering), "run_id").select(
        "run_number", "layer_name", "rows_processed", "rows_rejected"
    )


def _table_sizes(wh: Warehouse) -> dict[str, int]:
    tables = {
        "customers_stg": staged_of(wh, CUSTOMERS),
        "products_stg": staged_of(wh, PRODUCTS),
        "orders_stg": staged_of(wh, ORDERS),
        "rejected_records": wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA),
        "dim_customer": wh.dimension(CUSTOMERS),
        "dim_product": wh.dimension(PRODUCTS),
        "fact_order": committed_facts(wh),
        "run_log": wh.log(),
    }
    return {name: df.count() for name, df in tables.items()}


def rerun_without_new_files(spark, tables_dir):
    raw = landed_feeds(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, raw, system_clock)
    before = _table_sizes(wh)
    run_pipeline(wh, raw, system_clock)
    after = _table_sizes(wh)
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("rows_before", LongType()),
            StructField("rows_after", LongType()),
        ]
    )
    return local_table(spark, [(k, before[k], after[k]) for k in before], schema)


def failure_and_rerun(spark, tables_dir):
    raw = landed_feeds(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    for spec in ENTITIES:
        load_staging(wh, spec, raw[spec.name], system_clock)

    def fail():
        raise InjectedFailure("core load interrupted after the dimensions were written")

    try:
        load_core(wh, system_clock, after_dimensions=fail)
    except StepFailed:
        pass
    run_pipeline(wh, raw, system_clock)
    return committed_facts(wh).select(
        "order_id", "customer_id", "product_id", "order_date", "quantity", "sales_amount"
    )


def sales_report_view(spark, tables_dir):
    """The report read by name after a second run, through a view that was
    created after the first."""
    _two_runs(spark, tables_dir, between=create_report_view)
    return spark.table("sales_report")


# ---- replay by load day ------------------------------------------------------------
def replay_by_load_day(wh: Warehouse, raw: dict[str, DataFrame], clock=system_clock, days: list[date] | None = None) -> list[PipelineRun]:
    """Run the daily load once per load date, oldest first.  Run ``d`` is
    given every raw row loaded up to ``d``; batch tracking makes it consume
    exactly the batches of day ``d``."""
    if days is None:
        dates = union_all([df.select(F.to_date("load_timestamp").alias("d")) for df in raw.values()])
        days = [r.d for r in dates.distinct().orderBy("d").collect()]
    runs = []
    for d in days:
        upto = {k: v.filter(F.to_date("load_timestamp") <= F.lit(d)) for k, v in raw.items()}
        runs.append(run_pipeline(wh, upto, clock))
    return runs


def _replayed(spark, tables_dir, packed: bool = True) -> Warehouse:
    """A warehouse as one run per load date leaves it."""
    wh = Warehouse.fresh(spark)
    replay.replay_runs(wh, landed_feeds(spark, tables_dir), packed)
    return wh


def incremental_daily_runs(spark, tables_dir):
    """The facts that one run per load date ends with, each with the date of
    the run that inserted it."""
    return committed_facts(_replayed(spark, tables_dir)).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "sales_amount",
        F.to_date("load_timestamp").alias("inserted_on"),
    )


def incremental_daily_runs_log(spark, tables_dir):
    """The log rows of one run per load date."""
    return _replayed(spark, tables_dir).log().select(
        F.to_date("start_time").alias("run_date"), "layer_name", "status", "rows_processed", "rows_rejected"
    )


APPENDED = {
    **{e.staging_table: e.staged_schema for e in ENTITIES},
    FACT_TABLE: FACT_SCHEMA,
    REJECTS_TABLE: REJECT_SCHEMA,
}


def compact_run_files(spark, tables_dir):
    """Rows and files of each appended table before and after its runs are
    packed."""
    wh = _replayed(spark, tables_dir, packed=False)
    rows = []
    for name, read, pack in [
        *(
            (table, lambda t=table: wh.read_committed(t, APPENDED[t]), lambda t=table: wh.compact_table(t, APPENDED[t]))
            for table in APPENDED
        ),
        ("run_log", wh.log, wh.compact_log),
    ]:
        before = len(read().inputFiles())
        pack()
        rows.append((name, read().count(), before, len(read().inputFiles())))
    return local_table(spark, rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def rebuild_versus_daily_runs(spark, tables_dir):
    """The facts that a rebuild from all landed rows would add to, remove from
    or change in a warehouse filled by daily runs."""
    raw = raw_tables(spark, tables_dir)
    columns = ["customer_id", "product_id", "order_date", "quantity", "sales_amount"]
    daily = written(replay.replayed_facts(raw).select("order_id", *columns), "daily-facts")
    rebuilt = written(OneRunStar.from_raw(raw).facts().select("order_id", *columns), "rebuilt-facts")
    difference = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return differing_rows(daily, rebuilt, "order_id", columns).select(
        "order_id", difference.alias("difference"), *side_by_side(columns, "daily", "rebuilt")
    )


def sales_moved_by_region_changes(spark, tables_dir):
    """Booked orders by their customer's region then and now."""
    return replay.region_moves(raw_tables(spark, tables_dir))


def late_dimension_backlog(spark, tables_dir):
    """Per daily run, the orders still waiting for a customer or product."""
    return replay.waiting_by_run(raw_tables(spark, tables_dir))


def fact_arrival_delay(spark, tables_dir):
    """How long each order waited for its customer or product."""
    return replay.arrival_delays(raw_tables(spark, tables_dir))


def dimension_change_log(spark, tables_dir):
    """Every change of a customer's or product's attributes, with its date."""
    raw = raw_tables(spark, tables_dir)
    return union_all([replay.attribute_changes(raw[e.name], e) for e in (CUSTOMERS, PRODUCTS)])


# ---- previews --------------------------------------------------------------------------
PREVIEWED = {
    "dim_customer": ("customer_key", "customer_id", "customer_name", "region", "updated_at"),
    "dim_product": ("product_key", "product_id", "product_name", "category", "updated_at"),
    "fact_order": (
        "order_id", "customer_key", "product_key", "order_date", "quantity", "sales_amount", "load_timestamp"
    ),
    "rejected_records": REJECT_SCHEMA.fieldNames(),
}


def core_and_reject_previews(spark, tables_dir):
    """A few rows of each core table and of the rejected records, as JSON."""
    wh, _ = _one_run(spark, tables_dir)
    tables = {
        "dim_customer": wh.dimension(CUSTOMERS).limit(10),
        "dim_product": wh.dimension(PRODUCTS).limit(10),
        "fact_order": committed_facts(wh).limit(10),
        "rejected_records": wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA).limit(15),
    }
    return union_all(
        [
            rows.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*PREVIEWED[name])).alias("row_data"))
            for name, rows in tables.items()
        ]
    )
