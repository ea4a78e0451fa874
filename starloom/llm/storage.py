"""Tables written between the steps of an operator."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import scratch_root


#: Rows that Spark hands to a Python worker at once.
TEXTS_AT_ONCE = 1000


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python a thousand at a time.  Spark's ten
    thousand suit short rows; with texts they take up most of a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


@dataclass(frozen=True)
class StoredTable:
    """A DataFrame written as Parquet to the shared folder.

    ``frame`` reads the files, so a lost executor costs no more than a reread,
    and later steps do not repeat the plan that made the rows."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the files once no later step reads them."""
        spark = self.frame.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def store(df: DataFrame, name: str) -> StoredTable:
    """Write ``df`` into a new folder of the session's shared scratch space."""
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return StoredTable(df.sparkSession.read.schema(df.schema).parquet(path), path)
