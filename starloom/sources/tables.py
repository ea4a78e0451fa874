"""Parquet-backed warehouse tables with run-scoped commits.

Plain Parquet has no transactions, ``MERGE`` or identity columns, so the
warehouse keeps three simple conventions:

* **Append tables** (staging, rejected records, facts, consumed ingest
  batches, the order backlog and the runs each core load consumed) are
  written one directory per run: ``<table>/run_id=<id>/``.  A
  retried step writes under its own new run id, and a run's rows become
  visible only once its log row says ``SUCCESS``.  Readers list the committed
  run ids of the writing layer from the log (one row per load step, so the
  list is bounded by the number of steps, not by data) and read exactly
  those runs' folders.
* **Dimensions** are written as whole snapshots ``<table>/run_id=<id>/``; a
  one-row entry in ``dimension_versions`` written after the snapshot is the
  commit point, and readers take the highest committed version.  A snapshot
  is never overwritten while it is being read.
* **Packed runs**: ``compact`` rewrites the folders of many runs into few files
  that name the run of each row, then adds one manifest file.  Readers follow
  the manifest, so they see a run in its own folder or packed, never both.
* **What staging has to compare with** is kept beside the staged rows, so that
  no load reads their history: a snapshot of each customer's and product's
  newest staged version, and the ids of all staged orders in a table that is
  bucketed by id.  Both count only once the run that wrote them is committed.
* **The log** ``pipeline_log`` is append-only, one tiny directory per step,
  and is written last by every step.

Every write lands in the shared warehouse folder, which also cuts the lineage
between steps: later steps read the written files, not the plan that made
them.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.sources.local import local_table
from starloom.specs import CORE_LAYER, ENTITIES, LOG_SCHEMA, ORDERS, EntitySpec, dimension_schema

LOG_TABLE = "pipeline_log"
REJECTS_TABLE = "rejected_records"
FACT_TABLE = "fact_order"
BATCHES_TABLE = "ingest_batches"
VERSIONS_TABLE = "dimension_versions"
BACKLOG_TABLE = "order_backlog"
CORE_INPUTS_TABLE = "core_inputs"
ORDER_IDS_TABLE = "staged_order_ids"
PACKED_TABLE = "packed_runs"
PACKED_FILE_BYTES = 128 << 20

CORE_INPUT_SCHEMA = StructType([StructField("input_run_id", StringType(), False)])

_VERSION_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", LongType(), False),
        StructField("snapshot_run_id", StringType(), False),
    ]
)


_PACKED_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("folder", StringType(), True),
        StructField("version", LongType(), True),
        StructField("run_id", StringType(), True),
    ]
)
STAGING_LAYERS = tuple(e.layer_name for e in ENTITIES)


def writers_of(table: str) -> tuple[str, ...]:
    """The layers whose steps append to ``table``."""
    for e in ENTITIES:
        if table == e.staging_table:
            return (e.layer_name,)
    if table == ORDER_IDS_TABLE:
        return (ORDERS.layer_name,)
    if table in (REJECTS_TABLE, BATCHES_TABLE):
        return STAGING_LAYERS
    if table in (FACT_TABLE, BACKLOG_TABLE, CORE_INPUTS_TABLE):
        return (CORE_LAYER,)
    raise ValueError(f"unknown append table {table}")


def newest_table(spec: EntitySpec) -> str:
    """Where the newest staged version of every id of a feed is kept."""
    return f"{spec.staging_table}_newest"


def new_run_id() -> str:
    return str(uuid.uuid4())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  A local session without it (tests,
    a laptop) gets a fresh folder under the system temporary directory; a
    cluster session without it is an error, because a machine-local folder is
    not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as files in the session's shared scratch folder, for plans that
    read it more than once."""
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Warehouse:
    """The tables of one warehouse under ``root``.

    ``id_buckets`` is the number of buckets that staged order ids are kept in.
    It must stay the same for as long as the warehouse lives; give a large one a
    bucket for every few million orders."""

    spark: SparkSession
    root: str
    id_buckets: int = 16
    _committed: list[tuple[str, str, object]] | None = field(default=None, repr=False, compare=False)
    _versions_cache: list | None = field(default=None, repr=False, compare=False)
    _packed_cache: list | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """A new, empty warehouse in its own folder under ``root`` (default:
        the session's shared scratch folder)."""
        base = root or scratch_root(spark)
        wh = cls(spark, f"{base}/warehouse-{uuid.uuid4().hex}")
        wh.initialize()
        return wh

    def initialize(self) -> None:
        """Create the log and the dimension-version ledger, empty, so that
        readers of a new warehouse find both tables."""
        self._empty(LOG_SCHEMA).write.mode("append").parquet(f"{self.path(LOG_TABLE)}/run_id=init")
        self._empty(_VERSION_SCHEMA).write.mode("append").parquet(
            f"{self.path(VERSIONS_TABLE)}/run_id=init"
        )

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _empty(self, schema: StructType) -> DataFrame:
        return local_table(self.spark, [], schema)

    def _read_dir(self, table: str, schema: StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    # ---- append tables -------------------------------------------------
    def write_run(self, df: DataFrame, table: str, run_id: str) -> None:
        """Write one run's rows of an append table; a retry of the same run
        id replaces them."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/run_id={run_id}")

    def write_runs(self, df: DataFrame, table: str, run_ids: list[str], packed: bool = True) -> None:
        """Write the rows of many runs at once, each to the run that its column
        ``run_id`` names: packed into few files, or each run in its folder.
        Packed rows stay in the tasks that made them, a file for each task."""
        if packed:
            self._pack(df, table, run_ids)
        else:
            tasks = self.spark.sparkContext.defaultParallelism
            df.repartition(tasks, "run_id").write.partitionBy("run_id").mode("append").parquet(self.path(table))

    def _pack(self, df: DataFrame, table: str, run_ids: list[str]) -> None:
        """Write all rows of some runs, with their ``run_id``, into one new
        folder, then list the runs there."""
        folder = uuid.uuid4().hex
        target = f"{self.path(table)}_packed/folder={folder}"
        df.write.parquet(target)
        version = max((v for t, _, v, _ in self._manifest() if t == table), default=0) + 1
        entries = local_table(self.spark, [(table, folder, version, run) for run in run_ids], _PACKED_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.path(PACKED_TABLE))
        self._packed_cache = None

    def _manifest(self) -> list[tuple[str, str, int, str]]:
        """Which run of which table is packed in which folder, oldest version
        first: a row for each run of a table, read once and refreshed when this
        warehouse packs runs."""
        if self._packed_cache is None:
            found = self._read_dir(PACKED_TABLE, _PACKED_SCHEMA) if self._folders(PACKED_TABLE) else None
            self._packed_cache = [] if found is None else sorted(map(tuple, found.collect()), key=lambda row: row[2])
        return self._packed_cache

    def _parts(self, table: str, schema: StructType, run_ids: list[str]) -> list[DataFrame]:
        """What the given runs wrote, with ``run_id``, a part for each folder of
        packed runs and one for all runs in folders of their own."""
        with_run = StructType([*(f for f in schema if f.name != "run_id"), StructField("run_id", StringType(), True)])
        reader = self.spark.read.schema(with_run)
        wanted, parts = set(run_ids), []
        packed = {run: folder for name, folder, _, run in self._manifest() if name == table}
        loose = {f"run_id={r}" for r in wanted.difference(packed)}
        if own := sorted(loose & self._folders(table)) if loose else []:
            paths = [f"{self.path(table)}/{name}" for name in own]
            parts.append(reader.option("basePath", self.path(table)).parquet(*paths))
        for folder in sorted({packed[r] for r in wanted & packed.keys()}):
            held = {r for r, place in packed.items() if place == folder}
            rows = reader.parquet(f"{self.path(table)}_packed/folder={folder}").drop("folder")
            parts.append(rows if held <= wanted else rows.where(F.col("run_id").isin(sorted(held & wanted))))
        return parts

    def read_runs(self, table: str, schema: StructType, run_ids: list[str]) -> DataFrame:
        """Rows of ``table`` written by the given (committed) runs.  Only
        their files are read; a run that wrote no row may lack any."""
        parts = self._parts(table, schema, run_ids)
        return reduce(DataFrame.unionByName, parts).select(*schema.fieldNames()) if parts else self._empty(schema)

    def compact(self, table: str, schema: StructType, run_ids: list[str]) -> None:
        """Pack all that the given committed runs appended to a table.  Their old
        files stay for readers that have begun with them."""
        parts = self._parts(table, schema, run_ids)
        if not parts:
            return
        files = reduce(DataFrame.union, (p.select("_metadata.file_path", "_metadata.file_size") for p in parts))
        size = files.distinct().agg(F.sum("file_size")).first()[0] or 0
        rows = reduce(DataFrame.unionByName, parts)
        self._pack(rows.repartition(max(1, size // PACKED_FILE_BYTES)), table, run_ids)

    def _folders(self, table: str) -> set[str]:
        """Names of a table's run folders, as many as there are runs."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return {status.getPath().getName() for status in files.listStatus(path)} if files.exists(path) else set()

    def read_committed(self, table: str, schema: StructType) -> DataFrame:
        return self.read_runs(table, schema, self.committed_runs(writers_of(table)))

    def compact_table(self, table: str, schema: StructType) -> None:
        """Pack all committed runs of an append table."""
        self.compact(table, schema, self.committed_runs(writers_of(table)))

    def compact_log(self) -> None:
        self.compact(LOG_TABLE, LOG_SCHEMA, self._logged_steps())

    def prepare_packing(self, tables: tuple[tuple[str, StructType], ...]) -> None:
        """Create the manifest and the folders of packed and loose runs of some
        tables, empty, for readers that name them."""
        if not self._folders(PACKED_TABLE):
            self._empty(_PACKED_SCHEMA).write.mode("append").parquet(self.path(PACKED_TABLE))
        for table, schema in tables:
            if not self._folders(table):
                self._empty(schema).write.parquet(f"{self.path(table)}/run_id=init")
            if not self._folders(f"{table}_packed"):
                with_run = schema if "run_id" in schema.fieldNames() else StructType([*schema, StructField("run_id", StringType())])
                self._empty(with_run).write.parquet(f"{self.path(table)}_packed/folder=init")

    # ---- log -------------------------------------------------------------
    def append_log(self, rows: list[tuple]) -> None:
        df = local_table(self.spark, rows, LOG_SCHEMA).coalesce(1)
        df.write.mode("overwrite").parquet(f"{self.path(LOG_TABLE)}/run_id={rows[0][0]}")
        self._committed = None

    def refresh(self) -> None:
        """Read the log anew after other writers have added to it."""
        self._committed = None

    def _logged_steps(self) -> list[str]:
        packed = {run for name, _, _, run in self._manifest() if name == LOG_TABLE}
        folders = {name.removeprefix("run_id=") for name in self._folders(LOG_TABLE) if name.startswith("run_id=")}
        return sorted(packed | folders)

    def log(self) -> DataFrame:
        return self.read_runs(LOG_TABLE, LOG_SCHEMA, self._logged_steps())

    def committed_runs(self, layers: tuple[str, ...] | None = None) -> list[str]:
        """Run ids of successful steps, optionally of some layers only.  The
        list is bounded by the number of steps, not by data; it is read once
        and refreshed whenever this warehouse appends a log row (one writer
        per warehouse)."""
        return [rid for rid, layer, _ in self._successes() if layers is None or layer in layers]

    def _successes(self) -> list[tuple[str, str, object]]:
        if self._committed is None:
            ok = self.log().filter(F.col("status") == "SUCCESS").select("run_id", "layer_name", "end_time")
            self._committed = [(r.run_id, r.layer_name, r.end_time) for r in ok.collect()]
        return self._committed

    # ---- snapshots ---------------------------------------------------------
    def _versions(self) -> list[tuple[str, int, str]]:
        """Every snapshot's table, version and run, newest first; the ledger has
        one row per snapshot, is read once and refreshed when this warehouse
        writes a snapshot."""
        if self._versions_cache is None:
            df = self._read_dir(VERSIONS_TABLE, _VERSION_SCHEMA)
            rows = [] if df is None else df.select("table_name", "version", "snapshot_run_id").collect()
            self._versions_cache = sorted(map(tuple, rows), key=lambda row: -row[1])
        return self._versions_cache

    def current_version(self, table: str, runs: list[str] | None = None) -> tuple[int, str | None]:
        """Highest version of a table of snapshots and the run that wrote it,
        optionally among some runs only."""
        allowed = None if runs is None else set(runs)
        for name, version, run_id in self._versions():
            if name == table and (allowed is None or run_id in allowed):
                return version, run_id
        return 0, None

    def write_snapshot(self, df: DataFrame, table: str, schema: StructType, run_id: str) -> DataFrame:
        """Write a new snapshot, then list it as the next version; returns the
        written rows."""
        version, _ = self.current_version(table)
        target = f"{self.path(table)}/run_id={run_id}"
        df.write.mode("overwrite").parquet(target)
        entry = local_table(self.spark, [(table, version + 1, run_id)], _VERSION_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(
            f"{self.path(VERSIONS_TABLE)}/run_id={run_id}_{table}"
        )
        self._versions_cache = None
        return self.spark.read.schema(schema).parquet(target)

    def dimension(self, spec: EntitySpec) -> DataFrame:
        """The current committed snapshot of an entity's dimension."""
        assert spec.dimension is not None
        _, run_id = self.current_version(spec.dimension.table)
        return self.read_runs(spec.dimension.table, dimension_schema(spec), [run_id] if run_id else [])

    def write_dimension(self, df: DataFrame, spec: EntitySpec, run_id: str) -> DataFrame:
        """Write a new snapshot of a dimension and commit it."""
        assert spec.dimension is not None
        return self.write_snapshot(df, spec.dimension.table, dimension_schema(spec), run_id)

    # ---- what staging compares with -----------------------------------------
    def staged_versions(self, spec: EntitySpec) -> DataFrame:
        """The newest staged version of every id of a feed."""
        table = newest_table(spec)
        _, run_id = self.current_version(table, self.committed_runs((spec.layer_name,)))
        return self.read_runs(table, spec.staged_schema, [run_id] if run_id else [])

    def write_staged_versions(self, df: DataFrame, spec: EntitySpec, run_id: str) -> None:
        self.write_snapshot(df, newest_table(spec), spec.staged_schema, run_id)

    def _order_ids(self) -> str:
        """The catalog's name for the bucketed table of staged order ids.  The
        catalog only tells Spark about the buckets; all data is in the
        warehouse's folder, so any session can take it up."""
        name = f"staged_order_ids_{hashlib.md5(self.root.encode()).hexdigest()}"
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"""CREATE TABLE {name} (order_id DECIMAL(38, 0), run_id STRING) USING parquet
                PARTITIONED BY (run_id) CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.id_buckets} BUCKETS
                LOCATION '{self.path(ORDER_IDS_TABLE)}'"""
            )
            if self._folders(ORDER_IDS_TABLE):
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    def staged_order_ids(self) -> DataFrame:
        """Ids of all staged orders, laid out so that a join by id need not
        shuffle them."""
        runs = self.committed_runs(writers_of(ORDER_IDS_TABLE))
        return self.spark.table(self._order_ids()).where(F.col("run_id").isin(runs)).select("order_id")

    def write_staged_order_ids(self, ids: DataFrame, run_id: str) -> None:
        """Add the ids that a run staged."""
        placed = ids.select("order_id").repartition(self.id_buckets, "order_id")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self._order_ids()} PARTITION (run_id = '{run_id}') SELECT order_id FROM {{ids}}",
            ids=placed,
        )
