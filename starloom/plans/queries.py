"""Ready-made queries over a folder of landed tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landed raw tables (``customers_raw``, ``products_raw``, ``orders_raw``), the
undelivered feed lines (``feed_lines``) and the audit log of past loads
(``load_log``) as Parquet, and returns a lazy DataFrame.  Queries about the
state after "one run over all landed rows" either run the real load jobs
into a fresh warehouse (see :mod:`starloom.plans.scenarios`) or, when they
only read that state, compose the same operators lazily
(:class:`starloom.plans.model.OneRunStar`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import analytics, audit, profiles
from starloom.operators.incremental import changed_rows, latest_valid, new_rows
from starloom.operators.quality import clean, invalid_rows, quarantine, validate
from starloom.plans.model import OneRunStar
from starloom.sources.tables import REJECTS_TABLE, Warehouse, new_run_id
from starloom.specs import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, REJECT_SCHEMA, EntitySpec

# Boundary between "earlier" and "incoming" rows in the two-run scenarios.
SPLIT_TIME = datetime(2024, 7, 1)
# Reference time and layer of the recent-steps queries.
RECENT_STEPS_NOW = datetime(2024, 6, 15, 6, 30)
RECENT_LAYER = ORDERS.layer_name
PREVIEW_ROWS = 10


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {e.name: read_table(spark, tables_dir, e.raw_table) for e in ENTITIES}


def raw_of(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    return read_table(spark, tables_dir, spec.raw_table)


def one_run_star(spark: SparkSession, tables_dir: str) -> OneRunStar:
    return OneRunStar.from_raw(raw_tables(spark, tables_dir))


def _earlier(df: DataFrame) -> DataFrame:
    return df.filter(F.col("load_timestamp") < F.lit(SPLIT_TIME.isoformat(sep=" ")).cast("timestamp_ntz"))


def _incoming(df: DataFrame) -> DataFrame:
    return df.filter(F.col("load_timestamp") >= F.lit(SPLIT_TIME.isoformat(sep=" ")).cast("timestamp_ntz"))


# ---- validation and cleaning ------------------------------------------------
def validate_customers(spark, tables_dir):
    return validate(raw_of(spark, tables_dir, CUSTOMERS), CUSTOMERS)


def validate_products(spark, tables_dir):
    return validate(raw_of(spark, tables_dir, PRODUCTS), PRODUCTS)


def validate_orders(spark, tables_dir):
    return validate(raw_of(spark, tables_dir, ORDERS), ORDERS)


def clean_customers(spark, tables_dir):
    return clean(raw_of(spark, tables_dir, CUSTOMERS), CUSTOMERS)


def clean_products(spark, tables_dir):
    return clean(raw_of(spark, tables_dir, PRODUCTS), PRODUCTS)


def clean_orders(spark, tables_dir):
    return clean(raw_of(spark, tables_dir, ORDERS), ORDERS)


def latest_valid_customers(spark, tables_dir):
    return latest_valid(raw_of(spark, tables_dir, CUSTOMERS), CUSTOMERS)


def latest_valid_products(spark, tables_dir):
    return latest_valid(raw_of(spark, tables_dir, PRODUCTS), PRODUCTS)


def latest_valid_orders(spark, tables_dir):
    return latest_valid(raw_of(spark, tables_dir, ORDERS), ORDERS)


def rejected_rows(spark, tables_dir):
    """Every invalid row of the three feeds as a rejected record."""
    run_time = F.localtimestamp()
    return audit.union_all(
        [
            quarantine(invalid_rows(raw_of(spark, tables_dir, e), e), e, run_time)
            for e in ENTITIES
        ]
    )


def quarantine_rejects(spark, tables_dir):
    """Append the rejects of the three feeds to the rejected-records table of
    a new warehouse and return what the table then holds."""
    wh, run_id = Warehouse.fresh(spark), new_run_id()
    wh.write_run(rejected_rows(spark, tables_dir), REJECTS_TABLE, run_id)
    return wh.read_runs(REJECTS_TABLE, REJECT_SCHEMA, [run_id])


def reject_summary(spark, tables_dir):
    return audit.reject_summary(rejected_rows(spark, tables_dir))


# ---- incremental change detection ---------------------------------------
def _changed_versions(spark, tables_dir, spec: EntitySpec):
    raw = raw_of(spark, tables_dir, spec)
    current = latest_valid(_earlier(raw), spec)
    candidates = latest_valid(_incoming(raw), spec)
    return changed_rows(candidates, current, spec.key, spec.attributes)


def changed_customer_versions(spark, tables_dir):
    return _changed_versions(spark, tables_dir, CUSTOMERS)


def changed_product_versions(spark, tables_dir):
    return _changed_versions(spark, tables_dir, PRODUCTS)


def new_orders_not_staged(spark, tables_dir):
    raw = raw_of(spark, tables_dir, ORDERS)
    return new_rows(latest_valid(_incoming(raw), ORDERS), latest_valid(_earlier(raw), ORDERS), "order_id")


# ---- one-run star, read lazily ----------------------------------------------
def resolve_order_keys(spark, tables_dir):
    return one_run_star(spark, tables_dir).resolved_orders().select(
        "order_id", "customer_id", "product_id", "customer_key", "product_key"
    )


def orders_waiting_for_dimension(spark, tables_dir):
    return one_run_star(spark, tables_dir).waiting()


def load_metrics(spark, tables_dir):
    return audit.union_all(
        [profiles.load_metrics(raw_of(spark, tables_dir, e), e) for e in ENTITIES]
    )


def table_counts(spark, tables_dir):
    tables = {e.raw_table: raw_of(spark, tables_dir, e) for e in ENTITIES}
    tables["sales_report"] = one_run_star(spark, tables_dir).report()
    return audit.table_counts(tables)


def layer_row_counts(spark, tables_dir):
    raw = raw_tables(spark, tables_dir)
    star = OneRunStar.from_raw(raw)
    tables = {}
    for e in ENTITIES:
        tables[(e.name, "raw")] = raw[e.name]
        tables[(e.name, "staging")] = star.staged(e)
    tables[("customers", "core")] = star.customers
    tables[("products", "core")] = star.products
    tables[("orders", "core")] = star.facts()
    return audit.layer_counts(tables)


def table_preview(spark, tables_dir):
    return one_run_star(spark, tables_dir).report().limit(PREVIEW_ROWS)


def sales_by_region_month(spark, tables_dir):
    return analytics.sales_by_region_month(one_run_star(spark, tables_dir).report())


def sales_by_category_month(spark, tables_dir):
    return analytics.sales_by_category_month(one_run_star(spark, tables_dir).report())


def top_products_per_category(spark, tables_dir):
    return analytics.top_products_per_category(one_run_star(spark, tables_dir).report())


def customer_order_totals(spark, tables_dir):
    return analytics.customer_order_totals(one_run_star(spark, tables_dir).report())


def top_customers_share(spark, tables_dir):
    return analytics.top_customers_share(one_run_star(spark, tables_dir).report())


def approx_distinct_customers_by_region(spark, tables_dir):
    return analytics.approx_distinct_customers(one_run_star(spark, tables_dir).report())


def approx_amount_quantiles_by_category(spark, tables_dir):
    return analytics.approx_amount_quantiles(one_run_star(spark, tables_dir).report())


# ---- profiles ------------------------------------------------------------------
def approx_heavy_customers(spark, tables_dir):
    valid = raw_of(spark, tables_dir, ORDERS).filter(ORDERS.is_valid())
    return profiles.heavy_keys(valid, "customer_id", 0.01)


def reject_rule_breakdown(spark, tables_dir):
    return audit.union_all(
        [profiles.rule_breakdown(raw_of(spark, tables_dir, e), e) for e in ENTITIES]
    )


def order_date_format_profile(spark, tables_dir):
    return profiles.order_date_formats(raw_of(spark, tables_dir, ORDERS))


def region_value_profile(spark, tables_dir):
    return profiles.region_values(raw_of(spark, tables_dir, CUSTOMERS))


def repeated_raw_rows(spark, tables_dir):
    return audit.union_all(
        [profiles.repeated_rows(raw_of(spark, tables_dir, e), e.name) for e in ENTITIES]
    )


def id_text_collisions(spark, tables_dir):
    return audit.union_all(
        [profiles.id_text_collisions(raw_of(spark, tables_dir, e), e) for e in ENTITIES]
    )


def order_resend_conflicts(spark, tables_dir):
    return profiles.resend_conflicts(raw_of(spark, tables_dir, ORDERS), ORDERS)


def file_reconciliation(spark, tables_dir):
    return audit.union_all(
        [profiles.file_reconciliation(raw_of(spark, tables_dir, e), e) for e in ENTITIES]
    )


def daily_load_volume(spark, tables_dir):
    return audit.union_all(
        [profiles.daily_load_volume(raw_of(spark, tables_dir, e), e) for e in ENTITIES]
    )


def order_load_lag_distribution(spark, tables_dir):
    return profiles.load_lag_distribution(latest_valid_orders(spark, tables_dir))


def ingest_history(spark, tables_dir):
    return audit.union_all(
        [profiles.ingest_history(raw_of(spark, tables_dir, e), e.name) for e in ENTITIES]
    )


# ---- run log ---------------------------------------------------------------------
def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "load_log")


def latest_run_per_layer(spark, tables_dir):
    return audit.latest_runs(_log(spark, tables_dir))


def run_history(spark, tables_dir):
    return audit.run_history(_log(spark, tables_dir))


def recent_steps_last_hour(spark, tables_dir):
    return audit.recent_steps(_log(spark, tables_dir), RECENT_STEPS_NOW, hours=1, limit=20)


def recent_steps_one_layer(spark, tables_dir):
    return audit.layer_recent_runs(_log(spark, tables_dir), RECENT_LAYER, limit=10)


def run_summary(spark, tables_dir):
    return audit.run_summary(_log(spark, tables_dir))


def run_chain_history(spark, tables_dir):
    """The logged steps joined into runs: completed, stopped and missed ones."""
    return audit.run_chains(_log(spark, tables_dir))


def unrecovered_rejects(spark, tables_dir):
    """Ids that only ever arrived as rejected rows, with the orders they block."""
    orders = latest_valid_orders(spark, tables_dir)
    return audit.union_all(
        [profiles.unrecovered_ids(raw_of(spark, tables_dir, e), e, orders) for e in ENTITIES]
    )


def run_durations(spark, tables_dir):
    return audit.run_durations(_log(spark, tables_dir))


def failed_runs(spark, tables_dir):
    return audit.failed_runs(_log(spark, tables_dir))
