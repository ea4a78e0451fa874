from datetime import datetime, timedelta

from starloom.operators import audit
from starloom.specs import LOG_SCHEMA

T = datetime(2024, 6, 15, 6, 0)


# Rows in these tests are made up for the test.


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _row(run_id, layer, status, start_min, end_min, processed=1, rejected=0, error=None):
    return (run_id, layer, status, processed, rejected, error, T + timedelta(minutes=start_min), T + timedelta(minutes=end_min))


def test_summary_reports_latest_rows(spark):
    log = _log(
        spark,
        [
            _row("a", "CUSTOMERS_STAGING", "SUCCESS", 0, 1, 10, 1),
            _row("b", "PRODUCTS_STAGING", "SUCCESS", 1, 2, 20, 2),
            _row("c", "ORDERS_STAGING", "SUCCESS", 2, 3, 30, 3),
            _row("d", "CORE", "SUCCESS", 3, 4, 25, 0),
            _row("e", "ORDERS_STAGING", "FAILED", 10, 11, None, None, "boom"),
        ],
    )
    s = audit.run_summary(log).first()
    assert (s.customers_processed, s.products_processed, s.orders_processed, s.rejected_records) == (10, 20, 0, 0)
    assert s.status == "FAILED"
    assert s.message.split("\n")[1:] == [
        "",
        "Customers Processed: 10",
        "Products Processed: 20",
        "Orders Processed: 0",
        "Rejected Records: 0",
        "Pipeline Status: FAILED",
    ]


def test_summary_of_empty_log(spark):
    s = audit.run_summary(_log(spark, [])).first()
    assert (s.customers_processed, s.status) == (0, "FAILED")


def test_failed_runs_find_next_success(spark):
    log = _log(
        spark,
        [
            _row("f1", "CORE", "FAILED", 0, 1, None, None, "x"),
            _row("s1", "CORE", "SUCCESS", 0, 1),
            _row("s2", "CORE", "SUCCESS", 5, 6),
            _row("f2", "CORE", "FAILED", 7, 8, None, None, "y"),
            _row("s3", "ORDERS_STAGING", "SUCCESS", 9, 9),
        ],
    )
    got = {r.run_id: r.recovered_at for r in audit.failed_runs(log).collect()}
    assert got == {"f1": T + timedelta(minutes=6), "f2": None}


def test_history_positions_share_ties(spark):
    log = _log(spark, [_row("a", "CORE", "SUCCESS", 0, 5), _row("b", "CORE", "SUCCESS", 0, 5), _row("c", "CORE", "SUCCESS", 0, 1)])
    got = {r.run_id: r.position for r in audit.run_history(log).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_recent_steps_window_and_limit(spark):
    rows = [_row(f"r{i}", "CORE", "SUCCESS", -i, -i + 1) for i in range(0, 90, 3)]
    now = T + timedelta(minutes=30)
    got = audit.recent_steps(_log(spark, rows), now, hours=1, limit=20).collect()
    assert len(got) == 11
    assert len(audit.recent_steps(_log(spark, rows), now, hours=1, limit=5).collect()) == 5
    assert [r.position for r in got] == sorted(r.position for r in got)
    assert min(r.start_time for r in got) >= now - timedelta(hours=1)
