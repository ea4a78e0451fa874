"""What one daily run per load date would do, in set-based plans.

The warehouse is meant to run every day over what landed that day.  These
queries replay a whole history of such runs without running it day by day: a
customer or product is a member from its first load date with a valid row, a
version is staged on the date on which it first differs from the one before,
and an order becomes a fact once it is staged and both its members exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starloom.operators.audit import union_all
from starloom.operators.dimensional import as_of, dimension_join, resolve_keys, scd1_merge
from starloom.operators.incremental import latest_per_key, latest_versions
from starloom.operators.quality import VALID_FLAG, clean, quarantine, validate
from starloom.plans.jobs import ingest_batches
from starloom.sources.landed import LandedFeed
from starloom.sources.local import local_table
from starloom.sources.tables import (
    BACKLOG_TABLE,
    BATCHES_TABLE,
    CORE_INPUTS_TABLE,
    FACT_TABLE,
    LOG_TABLE,
    REJECTS_TABLE,
    Warehouse,
    newest_table,
)
from starloom.specs import (
    CORE_LAYER,
    CUSTOMERS,
    ENTITIES,
    FACT_SCHEMA,
    LAYER_ORDER,
    ORDERS,
    PRODUCTS,
    EntitySpec,
)


def load_date() -> Column:
    """The calendar date on which a raw row landed."""
    return F.to_date("load_timestamp")


def first_load_dates(raw: DataFrame, spec: EntitySpec, name: str) -> DataFrame:
    """Each id of a feed with the first load date of a valid row."""
    return clean(raw, spec).groupBy(spec.key).agg(F.min(load_date()).alias(name))


def replayed_orders(raw: dict[str, DataFrame]) -> DataFrame:
    """Every order as first staged: the newest valid version of its first load
    date (``landed_on``), with ``customer_since`` and ``product_since``, the
    dates on which its members arrived, null if they never did, and
    ``inserted_on``, the date of the run that made it a fact."""
    orders = clean(raw["orders"], ORDERS).withColumn("landed_on", load_date())
    staged = latest_per_key(orders, "order_id", [F.col("landed_on").asc(), *ORDERS.ranking()])
    customers = first_load_dates(raw["customers"], CUSTOMERS, "customer_since")
    products = first_load_dates(raw["products"], PRODUCTS, "product_since")
    with_customer = dimension_join(staged, customers, "customer_id", "left")
    known = F.col("customer_since").isNotNull() & F.col("product_since").isNotNull()
    return dimension_join(with_customer, products, "product_id", "left").withColumn(
        "inserted_on", F.when(known, F.greatest("landed_on", "customer_since", "product_since"))
    )


def replayed_facts(raw: dict[str, DataFrame]) -> DataFrame:
    """The fact table that the runs end with; later resends of an order never
    replace its first staged version."""
    return (
        replayed_orders(raw)
        .filter(F.col("inserted_on").isNotNull())
        .select("order_id", "customer_id", "product_id", "order_date", "quantity", "sales_amount", "inserted_on")
    )


def arrival_delays(raw: dict[str, DataFrame]) -> DataFrame:
    """Days from each order's landing to its insertion as a fact, and which of
    its members were missing on the day it landed."""
    lacks = {
        name: F.coalesce(F.col(f"{name}_since") > F.col("landed_on"), F.lit(True)) for name in ("customer", "product")
    }
    waited_for = (
        F.when(lacks["customer"] & lacks["product"], "both")
        .when(lacks["customer"], "customer")
        .when(lacks["product"], "product")
    )
    return replayed_orders(raw).select(
        "order_id",
        "landed_on",
        "inserted_on",
        F.datediff("inserted_on", "landed_on").alias("delay_days"),
        waited_for.alias("waited_for"),
    )


def waiting_by_run(raw: dict[str, DataFrame]) -> DataFrame:
    """For every run, the staged orders that are not facts after it, by what
    they lack.  An order waits from its own date until its members have come, so
    it adds one where a wait begins and takes one away where it ends; running
    totals over the dates give the counts."""
    waits = replayed_orders(raw).filter("inserted_on is null or inserted_on > landed_on")
    alike = waits.groupBy("landed_on", "customer_since", "product_since").agg(F.count(F.lit(1)).alias("orders"))
    never = F.lit("9999-12-31").cast("date")
    customer, product = (F.greatest("landed_on", F.coalesce(c, never)) for c in ("customer_since", "product_since"))
    spans = {
        "missing_both": (F.col("landed_on"), F.least(customer, product)),
        "missing_customer": (product, customer),
        "missing_product": (customer, product),
    }
    change = lambda kind, at, sign: F.struct(F.lit(kind).alias("kind"), at.alias("run_date"), (sign * F.col("orders")).alias("orders"))
    changes = alike.select(
        F.explode(
            F.filter(
                F.array(
                    *(F.when(a < b, change(kind, a, 1)) for kind, (a, b) in spans.items()),
                    *(F.when(a < b, change(kind, b, -1)) for kind, (a, b) in spans.items()),
                ),
                lambda c: c.isNotNull(),
            )
        ).alias("c")
    ).select("c.*")
    runs = union_all([rows.select(load_date().alias("run_date")) for rows in raw.values()]).dropna().distinct()
    by_date = changes.groupBy("run_date").pivot("kind", list(spans)).agg(F.sum("orders"))
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {kind: F.coalesce(F.sum(kind).over(so_far), F.lit(0)).cast("bigint") for kind in spans}
    return (
        runs.join(by_date, "run_date", "left")
        .select("run_date", *(total.alias(kind) for kind, total in totals.items()))
        .select(
            "run_date",
            (F.col("missing_customer") + F.col("missing_product") + F.col("missing_both")).alias("waiting_orders"),
            "missing_customer",
            "missing_product",
            "missing_both",
        )
    )


def staged_versions(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """The versions that the runs stage of a customer or product, each with the
    date of its run (``staged_on``): the newest of each date that differs from
    the one staged before."""
    by_date = Window.partitionBy(spec.key, "staged_on").orderBy(*spec.ranking())
    before = Window.partitionBy(spec.key).orderBy("staged_on")
    own = F.struct(*spec.attributes)
    return (
        clean(raw, spec)
        .withColumn("staged_on", load_date())
        .withColumn("rank", F.row_number().over(by_date))
        .filter("rank = 1")
        .withColumn("earlier", F.lag(own).over(before))
        .filter(~own.eqNullSafe(F.col("earlier")))
        .drop("rank")
    )


def attribute_changes(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per attribute that differs between two versions of a member
    staged one after the other."""
    pairs = F.array(
        *(
            F.struct(F.lit(a).alias("attribute"), F.col("earlier")[a].alias("old_value"), F.col(a).alias("new_value"))
            for a in spec.attributes
        )
    )
    return (
        staged_versions(raw, spec)
        .filter("earlier is not null")
        .select(F.col(spec.key).alias("natural_id"), "staged_on", F.explode(pairs).alias("change"))
        .filter(~F.col("change.old_value").eqNullSafe(F.col("change.new_value")))
        .select(
            F.lit(spec.name.removesuffix("s")).alias("entity"), "natural_id", "change.*", "staged_on"
        )
    )


def region_moves(raw: dict[str, DataFrame]) -> DataFrame:
    """Orders and their amounts by the region that their customer had when the
    order became a fact and the region that the customer has now.  Orders of one
    customer and date are added up first, so a customer who orders a lot brings
    no more rows than others."""
    booked = replayed_facts(raw).groupBy("customer_id", "inserted_on").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales_amount").alias("sales_amount")
    )
    versions = staged_versions(raw["customers"], CUSTOMERS)
    then = as_of(booked, versions, "customer_id", "inserted_on", "staged_on", "region")
    return then.groupBy(F.col("region_then").alias("region_when_inserted"), "region_now").agg(
        F.sum("orders").alias("orders"), F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount")
    )


def step_id(run_date: Column, layer: str | Column) -> Column:
    """The id under which a run's load of a layer is logged."""
    return F.concat_ws("-", F.lit("replay"), run_date, F.lit(layer) if isinstance(layer, str) else layer)


def replay_runs(wh: Warehouse, feeds: dict[str, LandedFeed], packed: bool = True) -> None:
    """Fill an empty warehouse with what one daily run per load date would have
    written: consumed batches, rejected records, staged rows, dimensions, facts,
    waiting orders and, last, the four log rows of every run.  Each table is
    written once, for all runs, and the next daily run continues from there.
    Rows without a load time belong to no run and are left to it."""
    dated = {name: feed.where(F.col("load_timestamp").isNotNull()) for name, feed in feeds.items()}
    raw = {name: feed.rows for name, feed in dated.items()}
    dates = union_all([feed.batches.select(load_date().alias("run_date")) for feed in dated.values()]).distinct()
    days = sorted(str(r.run_date) for r in dates.collect())
    if not days:
        return
    runs = {layer: [f"replay-{day}-{layer}" for day in days] for layer in LAYER_ORDER}
    staging_runs = [run for e in ENTITIES for run in runs[e.layer_name]]
    last = {layer: ids[-1] for layer, ids in runs.items()}
    flagged = {e.name: validate(raw[e.name], e) for e in ENTITIES}
    consumed = [ingest_batches(dated[e.name], e).withColumn("run_id", step_id(load_date(), e.layer_name)) for e in ENTITIES]
    wh.write_runs(union_all(consumed), BATCHES_TABLE, staging_runs)
    rejected = [
        quarantine(flagged[e.name].filter(~F.col(VALID_FLAG)), e, load_date().cast("timestamp_ntz")).withColumn(
            "run_id", step_id(F.to_date("rejected_at"), e.layer_name)
        )
        for e in ENTITIES
    ]
    wh.write_runs(union_all(rejected), REJECTS_TABLE, staging_runs, packed)

    for e in (CUSTOMERS, PRODUCTS):
        staged = staged_versions(raw[e.name], e).withColumn("run_id", step_id(F.col("staged_on"), e.layer_name))
        wh.write_runs(staged.select(*e.staged_schema.fieldNames(), "run_id"), e.staging_table, runs[e.layer_name], packed)
        written = wh.read_runs(e.staging_table, e.staged_schema, runs[e.layer_name])
        wh.write_staged_versions(latest_versions(written, e), e, last[e.layer_name])
        newest = wh.read_runs(newest_table(e), e.staged_schema, [last[e.layer_name]])
        members = scd1_merge(wh.dimension(e), newest, e, F.lit(days[-1]).cast("timestamp_ntz"))
        wh.write_dimension(members, e, last[CORE_LAYER])

    # The date of insertion stays beside the staged columns; loads do not read it.
    orders = replayed_orders(raw).withColumn("run_id", step_id(F.col("landed_on"), ORDERS.layer_name))
    order_runs, core_runs = runs[ORDERS.layer_name], runs[CORE_LAYER]
    kept = [*ORDERS.staged_schema.fieldNames(), "inserted_on", "run_id"]
    wh.write_runs(orders.select(*kept), ORDERS.staging_table, order_runs, packed)
    with_date = StructType([*ORDERS.staged_schema, StructField("inserted_on", DateType())])
    staged = wh.read_runs(ORDERS.staging_table, with_date, order_runs)
    wh.write_staged_order_ids(staged, order_runs[-1])
    wh.write_run(staged.filter("inserted_on is null").drop("inserted_on"), BACKLOG_TABLE, core_runs[-1])
    known = staged.filter("inserted_on is not null").drop("load_timestamp")
    facts = resolve_keys(known, wh.dimension(CUSTOMERS), wh.dimension(PRODUCTS))
    wh.write_runs(
        facts.withColumn("load_timestamp", F.col("inserted_on").cast("timestamp_ntz"))
        .withColumn("run_id", step_id(F.col("inserted_on"), CORE_LAYER))
        .select(*FACT_SCHEMA.fieldNames(), "run_id"),
        FACT_TABLE,
        core_runs,
        packed,
    )
    inputs = [*zip(order_runs, core_runs), *zip(core_runs, core_runs[1:])]
    consumed_runs = local_table(wh.spark, inputs, "input_run_id string, run_id string").coalesce(1)
    wh.write_runs(consumed_runs, CORE_INPUTS_TABLE, core_runs)

    inserted = wh.read_runs(FACT_TABLE, FACT_SCHEMA, core_runs)
    wh.write_runs(run_log(wh, days, flagged, inserted), LOG_TABLE, staging_runs + core_runs, packed)
    wh.refresh()


def run_log(wh: Warehouse, days: list[str], flagged: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """The four log rows of every run, in the columns of the run log.  A run
    has a row for each layer, with 0 where it had nothing to do; its times are
    the start of its date."""
    staging = [
        flagged[e.name]
        .groupBy(load_date().alias("run_date"), F.lit(e.layer_name).alias("layer_name"))
        .agg(
            F.count_if(F.col(VALID_FLAG)).alias("rows_processed"), F.count_if(~F.col(VALID_FLAG)).alias("rows_rejected")
        )
        for e in ENTITIES
    ]
    inserted = facts.groupBy(load_date().alias("run_date"), F.lit(CORE_LAYER).alias("layer_name")).agg(
        F.count("*").alias("rows_processed"), F.lit(0).cast("bigint").alias("rows_rejected")
    )
    steps = local_table(wh.spark, [(day, layer) for day in days for layer in LAYER_ORDER], "day string, layer_name string")
    start = F.col("run_date").cast("timestamp_ntz")
    return (
        steps.select(F.col("day").cast("date").alias("run_date"), "layer_name")
        .join(union_all([*staging, inserted]), ["run_date", "layer_name"], "left")
        .select(
            step_id(F.col("run_date"), F.col("layer_name")).alias("run_id"),
            "layer_name",
            F.lit("SUCCESS").alias("status"),
            F.coalesce("rows_processed", F.lit(0)).alias("rows_processed"),
            F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
            F.lit(None).cast("string").alias("error_message"),
            start.alias("start_time"),
            start.alias("end_time"),
        )
    )
