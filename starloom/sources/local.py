"""Small tables made from rows that the calling program holds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A few rows as a DataFrame.  They are handed over in Arrow's format, so no
    Python worker has to start to read them, and Spark knows how few they are
    when it plans a join."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [list(values) for values in zip(*rows)] or [[] for _ in fields]
    return spark.createDataFrame(pa.table(dict(zip(fields.fieldNames(), columns))), fields)
