from datetime import datetime

from starloom.operators.incremental import changed_rows, latest_valid, new_rows
from starloom.specs import CUSTOMERS, ORDERS

T1, T2, T3 = datetime(2024, 1, 1, 5), datetime(2024, 1, 2, 5), datetime(2024, 1, 3, 5)


def _rows(df, key="customer_id"):
    return {int(r[key]): r for r in df.collect()}


# Rows in these tests are made up for the test.


def test_newest_valid_version_wins(spark):
    raw = spark.createDataFrame(
        [
            ("7", "Ann", "WEST", "a.csv", T1),
            ("007", "Ann", "EAST", "b.csv", T2),
            ("7", "   ", "NORTH", "c.csv", T3),  # newer but invalid
            ("8", "Bo", "WEST", "a.csv", T1),
            ("8", "Bo", "WEST", "a.csv", T1),  # exact repeat
        ],
        CUSTOMERS.raw_schema,
    )
    got = _rows(latest_valid(raw, CUSTOMERS))
    assert set(got) == {7, 8}
    assert got[7].region == "EAST" and got[7].file_name == "b.csv"


def test_ties_resolve_the_same_under_any_partitioning(spark):
    rows = [("5", f"Name{i}", "WEST", "same.csv", T1) for i in range(20)]
    expected = None
    for parts in (1, 3, 7):
        raw = spark.createDataFrame(rows, CUSTOMERS.raw_schema).repartition(parts)
        got = _rows(latest_valid(raw, CUSTOMERS))[5].customer_name
        expected = expected or got
        assert got == expected == "Name9"


def test_change_detection_compares_with_current_version(spark):
    current = spark.createDataFrame(
        [(1, "Ann", "WEST"), (2, "Bo", None), (3, "Cy", "EAST")], "customer_id int, customer_name string, region string"
    )
    candidates = spark.createDataFrame(
        [(1, "Ann", "WEST"), (2, "Bo", None), (3, "Cy", "SOUTH"), (4, "Di", "EAST")],
        "customer_id int, customer_name string, region string",
    )
    changed = {r.customer_id for r in changed_rows(candidates, current, "customer_id", ("customer_name", "region")).collect()}
    assert changed == {3, 4}


def test_orders_stage_new_ids_only(spark):
    existing = spark.createDataFrame([(1,), (2,)], "order_id int")
    incoming = spark.createDataFrame([(2, 9), (3, 9)], "order_id int, quantity int")
    assert [r.order_id for r in new_rows(incoming, existing, "order_id").collect()] == [3]


def test_order_resend_with_later_load_replaces_within_a_run(spark):
    raw = spark.createDataFrame(
        [
            ("1", "10", "20", "2024-01-05", "2", "10.00", "a.csv", T1),
            ("1", "10", "20", "2024-01-05", "3", "11.00", "b.csv", T2),
            ("1", "10", "20", "2024-01-05", "many", "12.00", "c.csv", T3),
        ],
        ORDERS.raw_schema,
    )
    got = _rows(latest_valid(raw, ORDERS), "order_id")[1]
    assert int(got.quantity) == 3 and str(got.sales_amount) == "11.00"
