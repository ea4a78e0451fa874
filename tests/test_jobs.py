from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.operators.incremental import new_rows
from starloom.operators.quality import clean
from starloom.plans.jobs import (
    SteppingClock,
    StepFailed,
    load_core,
    ingest_batches,
    load_staging,
    rows_of_batches,
    run_pipeline,
    unconsumed_batches,
)
from starloom.plans.replay import arrival_delays, attribute_changes, replay_runs, replayed_facts
from starloom.plans.scenarios import (
    committed_facts,
    create_report_view,
    integrity_checks,
    replay_by_load_day,
    report_of,
    staged_of,
)
from starloom.sources.landed import LandedFeed
from starloom.sources.tables import BATCHES_TABLE, FACT_TABLE, REJECTS_TABLE, Warehouse
from starloom.specs import BATCH_SCHEMA, CUSTOMERS, ENTITIES, FACT_SCHEMA, ORDERS, PRODUCTS, REJECT_SCHEMA

D1, D2, D3 = datetime(2024, 1, 1, 5), datetime(2024, 1, 2, 5), datetime(2024, 1, 3, 5)

# Made-up feeds for the test: three load days with repeats, reverts,
# resends, late customers and invalid rows.
CUSTOMERS_ROWS = [
    ("1", "Ann", "WEST", "c1.csv", D1),
    ("2", "Bo", "EAST", "c1.csv", D1),
    ("2", "Bo", "EAST", "c1.csv", D1),
    ("C3", "Bad", "EAST", "c1.csv", D1),
    ("1", "Ann", "NORTH", "c2.csv", D2),
    ("3", "Cy", "SOUTH", "c2.csv", D2),
    ("1", "Ann", "WEST", "c3.csv", D3),
    ("2", "   ", "EAST", "c3.csv", D3),
]
PRODUCTS_ROWS = [
    ("10", "Mug", "Home", "p1.csv", D1),
    ("11", "Pen", "Office", "p1.csv", D1),
    ("11", "Pen", "Clearance", "p2.csv", D2),
    ("P12", "Bad", "Home", "p2.csv", D2),
]
ORDERS_ROWS = [
    ("100", "1", "10", "2024-01-01", "1", "5.00", "o1.csv", D1),
    ("101", "3", "10", "2024-01-01", "2", "6.00", "o1.csv", D1),  # customer 3 arrives on day 2
    ("102", "2", "11", "2024-01-01", "1", "7.00", "o1.csv", D1),
    ("103", "9", "10", "2024-01-01", "1", "8.00", "o1.csv", D1),  # customer never arrives
    ("104", "1", "10", "2024-02-30", "1", "8.00", "o1.csv", D1),
    ("102", "2", "11", "2024-01-01", "2", "8.00", "o2.csv", D2),  # resend with new values
    ("105", "2", "11", "1/2/2024", "2.5", "1e1", "o2.csv", D2),
    ("106", "1", "11", "2024-01-03", "many", "1.00", "o3.csv", D3),
    ("107", "1", "11", "03-JAN-2024", "1", "0.00", "o3.csv", D3),
]


@pytest.fixture()
def raw(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS_ROWS, CUSTOMERS.raw_schema),
        "products": spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS.raw_schema),
        "orders": spark.createDataFrame(ORDERS_ROWS, ORDERS.raw_schema),
    }


def clock():
    return SteppingClock(datetime(2024, 6, 1), timedelta(seconds=1))


def _facts(wh):
    return {int(r.order_id): r for r in committed_facts(wh).collect()}


def test_one_run(spark, raw):
    wh = Warehouse.fresh(spark)
    run = run_pipeline(wh, raw, clock())
    assert [r.status for r in run.results] == ["SUCCESS"] * 4
    staging = {r.layer_name: (r.rows_processed, r.rows_rejected) for r in run.results}
    assert staging["CUSTOMERS_STAGING"] == (6, 2)
    assert staging["PRODUCTS_STAGING"] == (3, 1)
    assert staging["ORDERS_STAGING"] == (7, 2)
    facts = _facts(wh)
    assert set(facts) == {100, 101, 102, 105, 107}
    assert staging_count(wh, ORDERS) == 6
    assert int(facts[102].quantity) == 2
    assert int(facts[105].quantity) == 3 and str(facts[105].sales_amount) == "10.00"
    report = {int(r.order_id): r for r in report_of(wh).collect()}
    assert report[100].region == "WEST" and report[102].category == "Clearance"
    assert all(r.violations == 0 for r in integrity_checks(wh).collect())
    summary = run.summary.first()
    assert summary.status == "SUCCESS" and summary.orders_processed == 7
    assert "Rejected Records: 2" in summary.message


def staging_count(wh, spec):
    return staged_of(wh, spec).count()


def test_rerun_changes_only_the_log(spark, raw):
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, raw, clock())
    keys = {r.customer_id: r.customer_key for r in wh.dimension(CUSTOMERS).collect()}
    before = {e.name: staging_count(wh, e) for e in ENTITIES}
    rejects = wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA).count()
    facts = committed_facts(wh).count()
    second = run_pipeline(wh, raw, clock())
    assert [r.rows_processed for r in second.results] == [0, 0, 0, 0]
    assert {e.name: staging_count(wh, e) for e in ENTITIES} == before
    assert wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA).count() == rejects
    assert committed_facts(wh).count() == facts
    assert {r.customer_id: r.customer_key for r in wh.dimension(CUSTOMERS).collect()} == keys
    assert wh.log().count() == 8


def test_per_day_runs_match_the_set_based_replay(spark, raw):
    wh = Warehouse.fresh(spark)
    runs = replay_by_load_day(wh, raw, clock())
    assert len(runs) == 3
    days = {D1.date(): 1, D2.date(): 2, D3.date(): 3}
    inserted = {}
    for n, run in enumerate(runs, start=1):
        core = run.results[-1]
        for r in wh.read_runs("fact_order", committed_facts(wh).schema, [core.run_id]).collect():
            inserted[int(r.order_id)] = n
    expected = {int(r.order_id): (days[r.inserted_on], r) for r in replayed_facts(raw).collect()}
    assert inserted == {k: v[0] for k, v in expected.items()}
    facts = _facts(wh)
    assert int(facts[102].quantity) == 1  # the first staged version wins across runs
    assert int(expected[102][1].quantity) == 1
    dim = {int(r.customer_id): (r.customer_key, r.region) for r in wh.dimension(CUSTOMERS).collect()}
    assert dim[1][1] == "WEST"  # WEST -> NORTH -> WEST
    replayed = Warehouse.fresh(spark)
    replay_runs(replayed, with_ledgers(raw))
    steps = lambda rows: {(r.layer_name, r.rows_processed, r.rows_rejected) for r in rows}
    logged = replayed.log().collect()
    assert [steps(r for r in logged if r.start_time.date() == day) for day in days] == [steps(run.results) for run in runs]


def with_ledgers(raw):
    return {name: LandedFeed.without_ledger(rows) for name, rows in raw.items()}


def table_contents(wh):
    """What a warehouse holds, apart from run ids, reject ids and its clock."""
    own = {e.name: staged_of(wh, e) for e in ENTITIES}
    own |= {e.dimension.table: wh.dimension(e).drop("updated_at") for e in (CUSTOMERS, PRODUCTS)}
    own |= {"facts": committed_facts(wh).drop("load_timestamp"), "batches": wh.read_committed(BATCHES_TABLE, BATCH_SCHEMA)}
    own["rejects"] = wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA).drop("reject_id", "rejected_at")
    return {name: sorted(rows.collect(), key=repr) for name, rows in own.items()}


def test_packed_rows_are_written_where_they_were_made(spark):
    """Packing moves no row to another task: each file has the rows of one."""
    wh = Warehouse.fresh(spark)
    rows = spark.range(0, 40, 1, 4).select(F.spark_partition_id().alias("task"), F.lit("a-run").alias("run_id"))
    wh.write_runs(rows, FACT_TABLE, ["a-run"])
    written = wh.read_runs(FACT_TABLE, rows.select("task").schema, ["a-run"])
    per_file = written.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("rows"))
    assert sorted((r.tasks, r.rows) for r in per_file.collect()) == [(1, 10)] * 4


@pytest.mark.parametrize("packed", [True, False])
def test_a_daily_run_continues_from_replayed_runs(spark, raw, packed):
    wh, looped = Warehouse.fresh(spark), Warehouse.fresh(spark)
    replay_runs(wh, with_ledgers(raw), packed)
    assert len(set(wh.committed_runs())) == 12
    replay_by_load_day(looped, raw, clock())
    held, expected = table_contents(wh), table_contents(looped)
    for name in expected.keys() - {"facts", "dim_customer", "dim_product"}:
        assert held[name] == expected[name], name
    assert integrity_checks(wh).filter("violations != 0").count() == 0
    later = run_pipeline(wh, raw, clock())
    assert [(r.rows_processed, r.rows_rejected) for r in later.results] == [(0, 0)] * 4
    assert table_contents(wh) == held
    # The customer that one order still waits for.
    late = spark.createDataFrame([("9", "Di", "EAST", "c9.csv", datetime(2024, 1, 9))], CUSTOMERS.raw_schema)
    run_pipeline(wh, {**raw, "customers": raw["customers"].union(late)}, clock())
    assert set(_facts(wh)) == {100, 101, 102, 103, 105, 107}


def test_packing_runs_changes_no_table_and_leaves_one_file(spark, raw):
    wh = Warehouse.fresh(spark)
    replay_by_load_day(wh, raw, clock())
    create_report_view(wh)
    held, report, log = table_contents(wh), sorted(report_of(wh).collect()), sorted(wh.log().collect())
    earlier_reader = committed_facts(wh)
    for _ in range(2):
        for e in ENTITIES:
            wh.compact_table(e.staging_table, e.staged_schema)
        wh.compact_table(FACT_TABLE, FACT_SCHEMA)
        wh.compact_log()
        for rows in (committed_facts(wh), staged_of(wh, ORDERS), wh.log()):
            assert len(rows.inputFiles()) == 1
        assert table_contents(wh) == held and sorted(wh.log().collect()) == log
        assert sorted(spark.table("sales_report").collect()) == sorted(report_of(wh).collect()) == report
        assert earlier_reader.count() == len(held["facts"])
    core = wh.committed_runs(("CORE",))
    assert sum(wh.read_runs(FACT_TABLE, FACT_SCHEMA, [r]).count() for r in core) == len(held["facts"])
    assert [r.rows_processed for r in run_pipeline(wh, raw, clock()).results] == [0] * 4
    assert table_contents(wh) == held


def test_new_batches_are_found_without_reading_raw_rows(spark, raw, tmp_path):
    feeds = {}
    for name, feed in with_ledgers(raw).items():
        feed.rows.write.parquet(f"{tmp_path}/{name}_raw")
        feed.batches.write.parquet(f"{tmp_path}/{name}_ledger")
        feeds[name] = LandedFeed(*(spark.read.parquet(f"{tmp_path}/{name}_{part}") for part in ("raw", "ledger")))
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, {name: feed.where(F.col("load_timestamp") < F.lit(D3)) for name, feed in feeds.items()}, clock())
    new = unconsumed_batches(wh, ORDERS, feeds["orders"], wh.committed_runs((ORDERS.layer_name,)))
    assert [r.file_name for r in new.collect()] == ["o3.csv"]
    assert not any("orders_raw" in path for path in new.inputFiles())
    assert [r.rows_processed for r in run_pipeline(wh, feeds, clock()).results] == [1, 0, 1, 1]


def test_a_small_load_starts_no_python_worker_and_writes_nothing_for_feeds_without_new_files(
    spark, raw, tmp_path, monkeypatch
):
    for name, rows in raw.items():
        rows.write.parquet(f"{tmp_path}/{name}")
    landed = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in raw}
    writes, write_parquet = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        writes.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        return write_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, landed, clock())
    assert writes and not any("ExistingRDD" in plan for _, plan in writes)
    writes.clear()
    assert load_staging(wh, CUSTOMERS, landed["customers"], clock()).rows_processed == 0
    assert [path.split("/")[-2] for path, _ in writes] == [BATCHES_TABLE, "pipeline_log"]


def test_new_orders_are_found_without_moving_staged_ids(spark, raw):
    wh = Warehouse.fresh(spark)
    for day in (D1, D3):
        load_staging(wh, ORDERS, raw["orders"].where(F.col("load_timestamp") <= F.lit(day)), clock())
    again = Warehouse(spark, wh.root)
    incoming = clean(raw["orders"], ORDERS).repartition(3)
    plan = new_rows(incoming, again.staged_order_ids(), "order_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the incoming orders are moved, to where the ids lie.
    assert steps.count("Exchange hashpartitioning(order_id") == 1 and f", {wh.id_buckets})" in steps
    assert plan.count() == 0


def test_report_view_shows_later_runs(spark, raw):
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, {name: rows.filter(F.col("load_timestamp") <= F.lit(D1)) for name, rows in raw.items()}, clock())
    create_report_view(wh)
    assert spark.table("sales_report").count() == 2
    run_pipeline(wh, raw, clock())
    shown = spark.table("sales_report")
    assert shown.columns == report_of(wh).columns
    assert sorted(shown.collect()) == sorted(report_of(wh).collect()) and shown.count() == 5


def test_delays_and_changes_of_daily_runs(raw):
    delays = {int(r.order_id): (r.delay_days, r.waited_for) for r in arrival_delays(raw).collect()}
    assert delays == {100: (0, None), 101: (1, "customer"), 102: (0, None), 103: (None, "customer"), 105: (0, None), 107: (0, None)}
    changes = attribute_changes(raw["customers"], CUSTOMERS).orderBy("staged_on").collect()
    assert [(int(r.natural_id), r.attribute, r.old_value, r.new_value, r.staged_on) for r in changes] == [
        (1, "region", "WEST", "NORTH", D2.date()),
        (1, "region", "NORTH", "WEST", D3.date()),
    ]


def test_a_later_file_with_a_known_load_time_is_loaded(spark, raw):
    """A batch is a file with its load time, so the second file is new."""
    wh = Warehouse.fresh(spark)
    load_staging(wh, ORDERS, raw["orders"], clock())
    late = spark.createDataFrame([("200", "1", "10", "2024-01-01", "1", "5.00", "late.csv", D1)], ORDERS.raw_schema)
    both = raw["orders"].union(late)
    assert load_staging(wh, ORDERS, both, clock()).rows_processed == 1
    assert load_staging(wh, ORDERS, both, clock()).rows_processed == 0
    assert staged_of(wh, ORDERS).filter("order_id = 200").count() == 1


def test_only_recent_files_are_scanned(spark, raw, tmp_path):
    raw["orders"].write.parquet(f"{tmp_path}/orders")
    landed = spark.read.parquet(f"{tmp_path}/orders")
    batches = ingest_batches(LandedFeed.without_ledger(landed), ORDERS).filter(F.col("load_timestamp") > F.lit(D2).cast("timestamp_ntz"))
    wh = Warehouse.fresh(spark)
    wh.write_run(batches, BATCHES_TABLE, "a")
    rows = rows_of_batches(landed, wh.read_runs(BATCHES_TABLE, BATCH_SCHEMA, ["a"]))
    assert rows.count() == 2
    assert "GreaterThanOrEqual(load_timestamp,2024-01-03T05:00)" in rows._jdf.queryExecution().toString()


def test_long_errors_are_logged_whole(spark, raw):
    wh, text = Warehouse.fresh(spark), "x" * 5000

    def fail():
        raise ValueError(text)

    with pytest.raises(StepFailed):
        load_core(wh, clock(), after_dimensions=fail)
    assert wh.log().filter("status = 'FAILED'").first().error_message == text


def test_region_revert_keeps_key(spark, raw):
    wh = Warehouse.fresh(spark)
    replay_by_load_day(wh, raw, clock())
    first_key = None
    staged = staged_of(wh, CUSTOMERS).filter(F.col("customer_id") == 1).orderBy("load_timestamp").collect()
    assert [r.region for r in staged] == ["WEST", "NORTH", "WEST"]
    first_key = wh.dimension(CUSTOMERS).filter(F.col("customer_id") == 1).first().customer_key
    assert first_key == 1


def test_failure_then_rerun(spark, raw):
    wh = Warehouse.fresh(spark)
    for spec in ENTITIES:
        load_staging(wh, spec, raw[spec.name], clock())

    def boom():
        raise RuntimeError("injected")

    with pytest.raises(StepFailed):
        load_core(wh, clock(), after_dimensions=boom)
    failed = wh.log().filter(F.col("status") == "FAILED").collect()
    assert len(failed) == 1 and failed[0].layer_name == "CORE" and "injected" in failed[0].error_message
    keys = {r.customer_id: r.customer_key for r in wh.dimension(CUSTOMERS).collect()}
    assert committed_facts(wh).count() == 0
    run_pipeline(wh, raw, clock())
    assert {r.customer_id: r.customer_key for r in wh.dimension(CUSTOMERS).collect()} == keys
    clean = Warehouse.fresh(spark)
    run_pipeline(clean, raw, clock())
    cols = ["order_id", "customer_id", "product_id", "order_date", "quantity", "sales_amount"]
    assert sorted(committed_facts(wh).select(cols).collect()) == sorted(committed_facts(clean).select(cols).collect())


def test_failed_step_stops_the_run(spark, raw):
    wh = Warehouse.fresh(spark)
    broken = dict(raw)
    broken["orders"] = raw["orders"].withColumn("quantity", F.raise_error(F.lit("bad feed")))
    run = run_pipeline(wh, broken, clock(), raise_on_failure=False)
    assert [r.layer_name for r in run.results] == ["CUSTOMERS_STAGING", "PRODUCTS_STAGING", "ORDERS_STAGING"]
    assert run.failed.status == "FAILED" and run.summary is None
    assert wh.log().filter(F.col("layer_name") == "CORE").count() == 0


def test_empty_feeds(spark):
    wh = Warehouse.fresh(spark)
    empty = {e.name: spark.createDataFrame([], e.raw_schema) for e in ENTITIES}
    run = run_pipeline(wh, empty, clock())
    assert [(r.rows_processed, r.rows_rejected) for r in run.results] == [(0, 0)] * 4
    assert report_of(wh).count() == 0


def test_full_rescan_rejects_again(spark, raw):
    wh = Warehouse.fresh(spark)
    run_pipeline(wh, raw, clock(), full_rescan=True)
    second = run_pipeline(wh, raw, clock(), full_rescan=True)
    assert [(r.rows_processed, r.rows_rejected) for r in second.results] == [(6, 2), (3, 1), (7, 2), (0, 0)]
    assert wh.read_committed(REJECTS_TABLE, REJECT_SCHEMA).count() == 10
