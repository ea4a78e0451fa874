from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from starloom.functions import ts_literal
from starloom.operators.dimensional import assign_keys, scd1_merge
from starloom.specs import CUSTOMERS, dimension_schema

NOW = datetime(2024, 1, 1, 6)


# Rows in these tests are made up for the test.


def test_keys_unique_and_independent_of_partitioning(spark):
    results = []
    for parts in (1, 5, 16):
        members = spark.range(0, 3000).select(F.col("id").cast("decimal(38,0)").alias("customer_id")).repartition(parts)
        keyed = assign_keys(members, "customer_id", "customer_key", F.lit(100))
        rows = {int(r.customer_id): r.customer_key for r in keyed.collect()}
        assert len(rows) == 3000
        assert len(set(rows.values())) == 3000
        assert min(rows.values()) == 101 and max(rows.values()) == 3100
        results.append(rows)
    assert results[0] == results[1] == results[2]


def test_scd1_merge_keeps_keys_and_overwrites(spark):
    dim = spark.createDataFrame(
        [(1, D(7), "Ann", "WEST", datetime(2023, 1, 1)), (2, D(8), "Bo", "EAST", datetime(2023, 1, 1))],
        dimension_schema(CUSTOMERS),
    )
    src = spark.createDataFrame(
        [(D(7), "Ann", "NORTH"), (D(9), "Cy", None)], "customer_id decimal(38,0), customer_name string, region string"
    )
    merged = {int(r.customer_id): r for r in scd1_merge(dim, src, CUSTOMERS, ts_literal(NOW)).collect()}
    assert merged[7].customer_key == 1 and merged[7].region == "NORTH" and merged[7].updated_at == NOW
    assert merged[8].customer_key == 2 and merged[8].updated_at == datetime(2023, 1, 1)
    assert merged[9].customer_key == 3 and merged[9].region is None


def test_scd1_merge_into_empty_dimension(spark):
    dim = spark.createDataFrame([], dimension_schema(CUSTOMERS))
    src = spark.createDataFrame([(D(5), "A", "W"), (D(6), "B", "E")], "customer_id decimal(38,0), customer_name string, region string")
    keys = sorted(r.customer_key for r in scd1_merge(dim, src, CUSTOMERS, ts_literal(NOW)).collect())
    assert keys == [1, 2]
