import json
from datetime import datetime

from pyspark.sql import functions as F

from starloom.operators.quality import clean, invalid_rows, quarantine, validate
from starloom.specs import CUSTOMERS, ORDERS, PRODUCTS

T = datetime(2024, 1, 1, 5, 0)

# Made-up feed rows for the test, with the damage the feeds are known to carry.
CUSTOMER_ROWS = [
    ("7", "Ann", "west", "c1.csv", T),
    ("007", " Ann ", " WEST", "c1.csv", T),
    ("C12", "Bob", "EAST", "c1.csv", T),
    ("", "Cid", "EAST", "c1.csv", T),
    (None, "Cid", "EAST", "c1.csv", T),
    (" 12 ", "Dee", "NORTH", "c1.csv", T),
    ("13", "   ", "NORTH", "c1.csv", T),
    ("14", "\tEve", "NORTH", "c1.csv", T),
    ("15", "Fay", None, "c1.csv", T),
    ("16", "Gus", " west", "c1.csv", T),
]


def test_customer_rules(spark):
    raw = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.raw_schema)
    flags = {(r.customer_id, r.customer_name): r.is_valid for r in validate(raw, CUSTOMERS).collect()}
    assert flags[("7", "Ann")] and flags[("007", " Ann ")] and flags[(" 12 ", "Dee")]
    assert flags[("14", "\tEve")] and flags[("16", "Gus")]
    assert not flags[("C12", "Bob")] and not flags[("", "Cid")] and not flags[(None, "Cid")]
    assert not flags[("13", "   ")] and not flags[("15", "Fay")]
    assert None not in flags.values()


def test_customer_cleaning(spark):
    raw = spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS.raw_schema)
    rows = {(r.customer_name, r.region) for r in clean(raw, CUSTOMERS).collect()}
    assert ("Ann", "WEST") in rows and ("\tEve", "NORTH") in rows
    assert ("Gus", " WEST") in rows


def test_product_rules(spark):
    rows = [
        ("1", "NULL", "Toys", "p.csv", T),
        ("2", None, "Toys", "p.csv", T),
        ("3", "Kettle", " ", "p.csv", T),
        ("P4", "Kettle", "Home", "p.csv", T),
        ("5", " Mug ", " electronics ", "p.csv", T),
    ]
    raw = spark.createDataFrame(rows, PRODUCTS.raw_schema)
    flags = {r.product_id: r.is_valid for r in validate(raw, PRODUCTS).collect()}
    assert flags == {"1": True, "2": False, "3": False, "P4": False, "5": True}
    cleaned = clean(raw, PRODUCTS).filter(F.col("product_id") == 5).first()
    assert (cleaned.product_name, cleaned.category) == ("Mug", "electronics")


def test_order_rules(spark):
    base = ["1", "10", "20", "2024-01-05", "2", "10.00"]

    def variant(i, v):
        row = list(base)
        row[i] = v
        return tuple(row) + ("o.csv", T)

    cases = {
        "ok": (tuple(base) + ("o.csv", T), True),
        "zero amount": (variant(5, "0.00"), True),
        "tiny negative": (variant(5, "-0.004"), True),
        "fraction qty": (variant(4, "2.5"), True),
        "padded qty": (variant(4, " 3 "), True),
        "slash date": (variant(3, "5/6/2024"), True),
        "neg qty": (variant(4, "-1"), False),
        "zero qty": (variant(4, "0"), False),
        "small qty": (variant(4, "0.4"), False),
        "word qty": (variant(4, "many"), False),
        "null qty": (variant(4, None), False),
        "neg amount": (variant(5, "-5.00"), False),
        "null amount": (variant(5, None), False),
        "comma amount": (variant(5, "1,299.00"), False),
        "overflow": (variant(5, "9999999999.995"), False),
        "bad date": (variant(3, "2024-02-30"), False),
        "n/a product": (variant(2, "n/a"), False),
        "X id": (variant(0, "X1"), False),
    }
    raw = spark.createDataFrame([row for row, _ in cases.values()], ORDERS.raw_schema)
    got = {tuple(r)[:6]: r.is_valid for r in validate(raw, ORDERS).collect()}
    for name, (row, expected) in cases.items():
        assert got[row[:6]] is expected, name


def test_quarantine_keeps_raw_fields(spark):
    raw = spark.createDataFrame(
        [("C12", None, "EAST", "c.csv", T), ("C12", None, "EAST", "c.csv", T)], CUSTOMERS.raw_schema
    )
    rejects = quarantine(invalid_rows(raw, CUSTOMERS), CUSTOMERS, F.lit(T)).collect()
    assert len(rejects) == 2
    assert len({r.reject_id for r in rejects}) == 2
    r = rejects[0]
    assert r.source_table == "CUSTOMERS_RAW" and r.reject_reason == "INVALID CUSTOMER DATA"
    assert json.loads(r.raw_data) == {"customer_id": "C12", "region": "EAST"}


def test_valid_and_rejected_are_complements(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/orders_raw.parquet")
    flagged = validate(raw, ORDERS)
    counts = flagged.groupBy("is_valid").count().collect()
    assert sum(r["count"] for r in counts) == raw.count()
    assert {r.is_valid for r in counts} <= {True, False}


def test_rules_explain_every_reject(spark, small_tables):
    from functools import reduce

    from starloom.specs import ENTITIES

    for spec in ENTITIES:
        raw = spark.read.parquet(f"{small_tables}/{spec.raw_table}.parquet")
        any_broken = reduce(lambda a, b: a | b, [broken for _, broken in spec.broken_rules()])
        mismatched = raw.filter(any_broken != ~spec.is_valid()).count()
        assert mismatched == 0, spec.name
