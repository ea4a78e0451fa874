"""Physical-plan checks: no Python in the row path, no pair-producing joins,
filters reach the scan, and hot join keys are split."""

import contextlib
import io

import pytest

from starloom.plans import queries
from starloom.operators.dimensional import dimension_join


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "latest_valid_orders",
        "quarantine_rejects",
        "file_reconciliation",
        "sales_by_region_month",
        "top_products_per_category",
        "customer_order_totals",
        "orders_waiting_for_dimension",
        "resolve_order_keys",
        "approx_heavy_customers",
        "order_resend_conflicts",
    ],
)
def test_no_python_and_no_pairs(spark, small_tables, name):
    plan = plan_of(getattr(queries, name)(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dedup_trims_before_the_shuffle(spark, small_tables):
    plan = plan_of(queries.latest_valid_orders(spark, small_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_split_filter_reaches_the_scan(spark, small_tables):
    plan = plan_of(queries.changed_customer_versions(spark, small_tables))
    assert "PushedFilters: [IsNotNull(load_timestamp), LessThan(load_timestamp" in plan
    assert "GreaterThanOrEqual(load_timestamp" in plan


def test_projection_is_pruned_at_the_scan(spark, small_tables):
    plan = plan_of(queries.region_value_profile(spark, small_tables))
    assert "ReadSchema: struct<region:string>" in plan


def test_hot_customer_is_split_at_run_time(spark, small_tables):
    """With thresholds lowered to the size of the test data, the partition of
    the customer with the most orders is split; the rows stay the same."""
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {name: spark.conf.get(name, None) for name in lowered}
    star = queries.one_run_star(spark, small_tables)
    plain = sorted(star.orders.join(star.customers.select("customer_id", "region"), "customer_id").collect())
    try:
        for name, value in lowered.items():
            spark.conf.set(name, value)
        orders = star.orders.repartition(8)
        joined = dimension_join(orders, star.customers.select("customer_id", "region"), "customer_id")
        assert sorted(joined.collect()) == plain
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_building_a_report_starts_no_job(spark, small_tables):
    star = queries.one_run_star(spark, small_tables)
    spark.sparkContext.setJobGroup("building", "plans only")
    try:
        star.report()
        star.waiting()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_resent_orders_are_shuffled_once(spark, small_tables):
    plan = plan_of(queries.order_resend_conflicts(spark, small_tables))
    assert plan.count("Arguments: hashpartitioning(") == 1 and "Expand" not in plan
