from decimal import Decimal
from datetime import date

import pytest

from starloom.functions import feed_date, money, whole_number, date_format_class
from starloom.operators.quality import clean, validate
from starloom.specs import ORDERS


NUMBER_CASES = [
    ("007", Decimal("7"), Decimal("7.00")),
    (" 12 ", Decimal("12"), Decimal("12.00")),
    ("\t12\t", Decimal("12"), Decimal("12.00")),
    ("2.5", Decimal("3"), Decimal("2.50")),
    ("-2.5", Decimal("-3"), Decimal("-2.50")),
    ("0.4", Decimal("0"), Decimal("0.40")),
    ("1e3", Decimal("1000"), Decimal("1000.00")),
    ("1e1", Decimal("10"), Decimal("10.00")),
    ("12.345", Decimal("12"), Decimal("12.35")),
    ("12345E-2", Decimal("123"), Decimal("123.45")),
    ("1e-999999999", Decimal("0"), Decimal("0.00")),
    ("-1.5e-99999999999999999999", Decimal("0"), Decimal("0.00")),
    ("0.0e999999999", Decimal("0"), Decimal("0.00")),
    ("1e999999999", None, None),
    ("0." + "0" * 300 + "12e302", Decimal("12"), Decimal("12.00")),
    ("-0.004", Decimal("0"), Decimal("0.00")),
    ("9999999999.995", Decimal("10000000000"), None),
    ("1,000", None, None),
    ("$45.00", None, None),
    ("abc", None, None),
    ("NaN", None, None),
    ("Infinity", None, None),
    ("0x1F", None, None),
    ("1_000", None, None),
    ("12L", None, None),
    ("", None, None),
    (None, None, None),
    ("1" * 39, None, None),
    ("0" * 50 + "1", Decimal("1"), Decimal("1.00")),
    ("1\u06632", None, None),
    ("12\x01", None, None),
    ("1e2", Decimal("100"), Decimal("100.00")),
]


def test_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = df.select("t", whole_number("t").alias("n"), money("t").alias("m")).collect()
    by_text = {r.t: (r.n, r.m) for r in got}
    for text, n, m in NUMBER_CASES:
        assert by_text[text] == (n, m), text


DATE_CASES = [
    ("2024-01-05", date(2024, 1, 5)),
    ("2024-1-5", date(2024, 1, 5)),
    ("01/05/2024", date(2024, 1, 5)),
    ("5/6/2024", date(2024, 5, 6)),
    ("05-Jan-2024", date(2024, 1, 5)),
    ("05-JAN-2024", date(2024, 1, 5)),
    ("5-jan-2024", date(2024, 1, 5)),
    ("2024-02-29", date(2024, 2, 29)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024", None),
    ("2024-01", None),
    ("2024/01/05", None),
    ("2024-01-05 junk", None),
    (" 2024-01-05", None),
    ("2024-01-05 10:00:00", None),
    ("20240812", None),
    ("2024-1-5 7", None),
    ("20240-1-05", None),
    ("2024-01- 5", None),
    ("2024-001-05", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = {r.t: r.d for r in df.select("t", feed_date("t").alias("d")).collect()}
    for text, expected in DATE_CASES:
        assert got[text] == expected, text


@pytest.mark.parametrize(
    "text,cls",
    [
        (None, "null"),
        ("2024-02-30", "invalid"),
        ("2024-01-05", "iso"),
        ("2024-1-5", "unpadded"),
        ("1/5/2024", "slash"),
        ("05-jan-2024", "month_name"),
    ],
)
def test_date_format_class(spark, text, cls):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(date_format_class("t")).first()[0] == cls


def test_usual_texts_are_read_without_patterns(spark):
    text = spark.createDataFrame([("12.50", "2024-01-05")], "n string, d string")
    for column in (whole_number("n"), money("n"), feed_date("d")):
        plan = text.select(column)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("cast(") < plan.index("RLIKE")


@pytest.mark.parametrize("judge", [clean, validate])
def test_typing_orders_leaves_no_method_too_long_to_compile(spark, tmp_path, judge):
    """The JVM only interprets methods of more than 8000 bytes of code."""
    spark.createDataFrame([], ORDERS.raw_schema).write.parquet(f"{tmp_path}/orders")
    rows = judge(spark.read.parquet(f"{tmp_path}/orders"), ORDERS)
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
