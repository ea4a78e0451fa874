"""The load jobs: staging loads, the core load and the daily run.

Each job is a Python function that declares DataFrame plans and writes their
results; Spark does all row work.  A job:

1. takes a run id and a start time from an injectable clock;
2. processes only the ingest batches (a file with one of its load times) that
   no successful load of its entity consumed yet, or every batch in
   full-rescan mode;
3. writes its outputs under its run id, then appends one log row, which is
   the commit point; on any error it appends a ``FAILED`` row with the
   message and re-raises, so later steps do not run.

A staging load passes over its new raw rows twice and keeps no copy of them:
the first pass writes the rejected records while ``DataFrame.observe`` counts
valid and rejected rows, the second types, deduplicates and stages the valid
ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions import ts_literal
from starloom.operators.audit import run_summary
from starloom.operators.dimensional import fact_rows, scd1_merge
from starloom.operators.incremental import changed_rows, latest_versions, new_rows
from starloom.operators.quality import VALID_FLAG, clean, quarantine, validate
from starloom.sources.landed import LandedFeed
from starloom.sources.local import local_table
from starloom.sources.tables import (
    BACKLOG_TABLE,
    BATCHES_TABLE,
    CORE_INPUT_SCHEMA,
    CORE_INPUTS_TABLE,
    FACT_TABLE,
    REJECTS_TABLE,
    Warehouse,
    new_run_id,
)
from starloom.specs import (
    BATCH_SCHEMA,
    CORE_LAYER,
    CUSTOMERS,
    ENTITIES,
    FACT_SCHEMA,
    ORDERS,
    PRODUCTS,
    EntitySpec,
)

Clock = Callable[[], datetime]


def system_clock() -> datetime:
    """Current UTC time as a naive timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class SteppingClock:
    """A deterministic clock for tests and replays: each call returns the
    previous time plus ``step``."""

    def __init__(self, start: datetime, step: timedelta = timedelta(seconds=1)):
        self._next = start
        self._step = step

    def __call__(self) -> datetime:
        now = self._next
        self._next = now + self._step
        return now

    def move_to(self, when: datetime) -> None:
        if when > self._next:
            self._next = when


class ManualClock:
    """A clock that returns whatever time it was last set to (for replays
    that stamp each ingest batch with its recorded arrival time)."""

    def __init__(self, start: datetime):
        self._now = start

    def set(self, when: datetime) -> None:
        self._now = when

    def __call__(self) -> datetime:
        return self._now


@dataclass
class RunResult:
    """One logged step."""

    run_id: str
    layer_name: str
    status: str
    rows_processed: int | None
    rows_rejected: int | None
    error_message: str | None
    start_time: datetime
    end_time: datetime

    def as_row(self) -> tuple:
        return (
            self.run_id,
            self.layer_name,
            self.status,
            self.rows_processed,
            self.rows_rejected,
            self.error_message,
            self.start_time,
            self.end_time,
        )


class StepFailed(RuntimeError):
    """A load step failed; its ``FAILED`` log row has been written."""

    def __init__(self, result: RunResult, cause: BaseException):
        super().__init__(f"{result.layer_name} failed: {cause}")
        self.result = result


def _logged(wh: Warehouse, layer: str, clock: Clock, run_id: str | None, body) -> RunResult:
    run_id = run_id or new_run_id()
    start = clock()
    try:
        processed, rejected = body(run_id, start)
    except Exception as exc:  # the step is logged as failed, then re-raised
        end = clock()
        result = RunResult(
            run_id, layer, "FAILED", None, None, str(exc) or type(exc).__name__, start, end
        )
        wh.append_log([result.as_row()])
        raise StepFailed(result, exc) from exc
    end = clock()
    result = RunResult(run_id, layer, "SUCCESS", processed, rejected, None, start, end)
    wh.append_log([result.as_row()])
    return result


def _same_batch(rows: DataFrame, batches: DataFrame):
    return rows["file_name"].eqNullSafe(batches["file_name"]) & rows["load_timestamp"].eqNullSafe(
        batches["load_timestamp"]
    )


def ingest_batches(feed: LandedFeed, spec: EntitySpec) -> DataFrame:
    """The ingest batches of a feed, as loads record them."""
    return feed.batches.select(F.lit(spec.name).alias("entity"), "file_name", "load_timestamp").distinct()


def unconsumed_batches(wh: Warehouse, spec: EntitySpec, feed: LandedFeed, committed: list[str]) -> DataFrame:
    """The ingest batches that no committed load of the entity consumed.  Reads
    the feed's ledger and the warehouse's, no raw row."""
    consumed = wh.read_runs(BATCHES_TABLE, BATCH_SCHEMA, committed).filter(F.col("entity") == spec.name)
    found = ingest_batches(feed, spec)
    return found.join(consumed, _same_batch(found, consumed), "left_anti")


def rows_of_batches(raw: DataFrame, batches: DataFrame) -> DataFrame | None:
    """The raw rows of some batches, or None without any batch.  The earliest
    load time among them goes to the scan as a plain filter, so older files and
    row groups are skipped."""
    known = batches.agg(F.count(F.lit(1)), F.min("load_timestamp"), F.count("load_timestamp")).first()
    if not known[0]:
        return None
    recent = F.col("load_timestamp") >= ts_literal(known[1]) if known[2] else F.lit(False)
    if known[2] < known[0]:
        recent = recent | F.col("load_timestamp").isNull()
    rows = raw.filter(recent)
    return rows.join(batches, _same_batch(rows, batches), "left_semi")


def stage(wh: Warehouse, spec: EntitySpec, candidates: DataFrame, run_id: str) -> None:
    """Append the versions among ``candidates`` (one per id) that staging
    lacks, and bring up to date what later loads compare with."""
    if not spec.track_changes:
        wh.write_run(new_rows(candidates, wh.staged_order_ids(), spec.key), spec.staging_table, run_id)
        wh.write_staged_order_ids(wh.read_runs(spec.staging_table, spec.staged_schema, [run_id]), run_id)
        return
    newest = wh.staged_versions(spec)
    counts = Observation()
    changed = changed_rows(candidates, newest, spec.key, spec.attributes)
    wh.write_run(changed.observe(counts, F.count(F.lit(1)).alias("staged")), spec.staging_table, run_id)
    if counts.get.get("staged", 0):
        written = wh.read_runs(spec.staging_table, spec.staged_schema, [run_id])
        wh.write_staged_versions(latest_versions(newest.unionByName(written), spec), spec, run_id)


def load_staging(
    wh: Warehouse,
    spec: EntitySpec,
    feed: LandedFeed | DataFrame,
    clock: Clock = system_clock,
    full_rescan: bool = False,
    run_id: str | None = None,
) -> RunResult:
    """Validate, quarantine, type, deduplicate and stage one feed's new
    batches, then log the load.  ``rows_processed`` counts valid raw rows
    before deduplication and ``rows_rejected`` the invalid ones.

    The list of batches is written first, under the run's id, and both passes
    over the rows use what was written: files that land meanwhile wait for the
    next load.  Without a new batch only the load is logged.  A feed given as
    plain rows has its batches looked up in them."""
    landed = feed if isinstance(feed, LandedFeed) else LandedFeed.without_ledger(feed)

    def body(rid: str, start: datetime):
        own = wh.committed_runs((spec.layer_name,))
        wh.write_run(
            ingest_batches(landed, spec) if full_rescan else unconsumed_batches(wh, spec, landed, own),
            BATCHES_TABLE,
            rid,
        )
        new = rows_of_batches(landed.rows, wh.read_runs(BATCHES_TABLE, BATCH_SCHEMA, [rid]))
        if new is None:
            return 0, 0
        counts = Observation()
        observed = validate(new, spec).observe(
            counts,
            F.count_if(F.col(VALID_FLAG)).alias("valid"),
            F.count_if(~F.col(VALID_FLAG)).alias("rejected"),
        )
        wh.write_run(
            quarantine(observed.filter(~F.col(VALID_FLAG)), spec, ts_literal(start)),
            REJECTS_TABLE,
            rid,
        )
        metrics = counts.get
        stage(wh, spec, latest_versions(clean(new, spec), spec), rid)
        return int(metrics.get("valid", 0)), int(metrics.get("rejected", 0))

    return _logged(wh, spec.layer_name, clock, run_id, body)


def load_dimension(wh: Warehouse, spec: EntitySpec, run_id: str, now) -> DataFrame:
    """Upsert one dimension from the newest staged version of every id and
    commit the new snapshot; returns the written snapshot."""
    merged = scd1_merge(wh.dimension(spec), wh.staged_versions(spec), spec, ts_literal(now))
    return wh.write_dimension(merged, spec, run_id)


def pending_orders(wh: Warehouse) -> tuple[list[str], DataFrame]:
    """The orders a core load must try: those staged by order staging runs
    that no committed core load consumed yet, plus the backlog of staged
    orders still waiting for a customer or product that the last committed
    core load left.  Each core load records the runs it consumed (staging
    runs and the backlog's core run), so each staged order is read by
    exactly one of the two and the load never rereads all staged orders or
    all facts.  The run lists are bounded by the number of runs."""
    core_runs = wh.committed_runs((CORE_LAYER,))
    consumed = {
        r.input_run_id for r in wh.read_runs(CORE_INPUTS_TABLE, CORE_INPUT_SCHEMA, core_runs).collect()
    }
    fresh_runs = [r for r in wh.committed_runs((ORDERS.layer_name,)) if r not in consumed]
    live_backlogs = [r for r in core_runs if r not in consumed]
    fresh = wh.read_runs(ORDERS.staging_table, ORDERS.staged_schema, fresh_runs)
    backlog = wh.read_runs(BACKLOG_TABLE, ORDERS.staged_schema, live_backlogs)
    return fresh_runs + live_backlogs, fresh.unionByName(backlog)


def load_core(
    wh: Warehouse,
    clock: Clock = system_clock,
    run_id: str | None = None,
    after_dimensions: Callable[[], None] | None = None,
) -> RunResult:
    """Upsert both dimensions from staging, then append every staged order
    not yet a fact whose customer and product are members.  Orders still
    waiting for a member are kept in the run's backlog and retried by the
    next run.  ``after_dimensions`` runs between the two phases (a hook for
    failure drills)."""

    def body(rid: str, start: datetime):
        dim_c = load_dimension(wh, CUSTOMERS, rid, start)
        dim_p = load_dimension(wh, PRODUCTS, rid, start)
        if after_dimensions is not None:
            after_dimensions()
        inputs, candidates = pending_orders(wh)
        counts = Observation()
        new_facts = fact_rows(candidates, None, dim_c, dim_p, ts_literal(start)).observe(
            counts, F.count(F.lit(1)).alias("inserted")
        )
        wh.write_run(new_facts, FACT_TABLE, rid)
        written = wh.read_runs(FACT_TABLE, FACT_SCHEMA, [rid]).select("order_id")
        wh.write_run(candidates.join(written, "order_id", "left_anti"), BACKLOG_TABLE, rid)
        wh.write_run(local_table(wh.spark, [(r,) for r in inputs], CORE_INPUT_SCHEMA), CORE_INPUTS_TABLE, rid)
        return int(counts.get.get("inserted", 0)), 0

    return _logged(wh, CORE_LAYER, clock, run_id, body)


@dataclass
class PipelineRun:
    """Result of one daily run: the logged steps and, when every step
    succeeded, the run summary built from the log."""

    results: list[RunResult] = field(default_factory=list)
    summary: DataFrame | None = None
    failed: RunResult | None = None


def run_pipeline(
    wh: Warehouse,
    raw: dict[str, LandedFeed | DataFrame],
    clock: Clock = system_clock,
    full_rescan: bool = False,
    after_dimensions: Callable[[], None] | None = None,
    raise_on_failure: bool = True,
) -> PipelineRun:
    """The daily run: three staging loads, the core load, then the summary.
    Stops at the first failed step (already logged ``FAILED``)."""
    run = PipelineRun()
    try:
        for spec in ENTITIES:
            run.results.append(load_staging(wh, spec, raw[spec.name], clock, full_rescan))
        run.results.append(load_core(wh, clock, after_dimensions=after_dimensions))
    except StepFailed as failure:
        run.failed = failure.result
        run.results.append(failure.result)
        if raise_on_failure:
            raise
        return run
    run.summary = run_summary(wh.log())
    return run
