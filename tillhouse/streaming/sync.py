"""Keep final tables in sync with raw table loads and change streams."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, now
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import CHANGING_ENTITIES, DEVICE_EVENT, Entity
from tillhouse.session import concurrently
from tillhouse.sources.inputs import SENT_AT, Inputs
from tillhouse.streaming.jobs import Refresh, StreamJob
from tillhouse.warehouse.finals import open_final_table
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import Table

SYNCED_ENTITIES = (*CHANGING_ENTITIES, DEVICE_EVENT)

RUN_COLUMNS = {
    "finished_at": "timestamp",
    "run_seconds": "double",
    "rows_read": "bigint",
    "last_batch_no": "int",
    SENT_AT: "bigint",
}


def sync(
    warehouse: Warehouse,
    inputs: Inputs,
    entities: Sequence[Entity] = CHANGING_ENTITIES,
    once: bool = False,
    seed: bool = True,
    after_run: Callable[[Entity], None] | None = None,
) -> list[StreamingQuery]:
    """Sync final tables concurrently, each with its own checkpoint and schedule.

    Args:
        once: Apply pending changes and return, instead of returning the running queries.
        seed: Backfill mutable tables that were never seeded. Otherwise they start empty.
        after_run: Called with an entity whenever its table may have changed.
    """

    def sync_entity(entity: Entity) -> list[StreamingQuery]:
        callbacks = [partial(after_run, entity)] if after_run else []
        job = sync_job(warehouse, inputs, entity, callbacks, seed)
        if not once:
            return [job.start(), job.watch()]
        job.run_once()
        return []

    query_lists = concurrently(
        warehouse.spark, [partial(sync_entity, entity) for entity in entities]
    )
    return [query for queries in query_lists for query in queries]


def sync_job(
    warehouse: Warehouse,
    inputs: Inputs,
    entity: Entity,
    refreshes: Sequence[Refresh] = (),
    seed: bool = True,
) -> StreamJob:
    """Build a job that syncs one final table, then runs ``refreshes`` for its derived tables."""
    final_table = open_final_table(warehouse, entity)
    # Stopping just after a write can leave the catalog entry stale.
    final_table.table.after_write(final_table.table)
    if entity is DEVICE_EVENT:
        return event_capture_job(warehouse, inputs, [final_table.refresh, *refreshes])
    # If the table is already seeded, pending loads are applied with the first changes.
    if seed and final_table.needs_seed():
        seed_if_new(warehouse, inputs, entity)

    def record_changes(batch_df: DataFrame, label: str) -> dict:
        # Find the affected partitions and compute run metrics in a single pass over the changes.
        partitions_expr = final_table.touched_partitions().alias("parts")
        metrics = (
            batch_df.agg(partitions_expr, *_run_metrics(col("batch_no")))
            .first()
            .asDict()
        )
        if partitions := metrics.pop("parts"):
            final_table.record(batch_df, partitions, label)
        return metrics

    changes_df = inputs.change_stream(entity)
    return _logged_job(
        warehouse, entity, changes_df, record_changes, [final_table.refresh, *refreshes]
    )


def seed_if_new(warehouse: Warehouse, inputs: Inputs, entity: Entity) -> None:
    """Seed a final table from the captured rows if not yet seeded, then apply pending loads."""
    final_table = open_final_table(warehouse, entity)
    if entity is DEVICE_EVENT:
        event_capture_job(warehouse, inputs, [final_table.refresh]).run_once()
        return
    with final_table.log.lock:
        if final_table.needs_seed():
            final_table.seed(inputs.raw(entity))
        final_table.refresh()


def event_capture_job(
    warehouse: Warehouse, inputs: Inputs, refreshes: Sequence[Refresh] = ()
) -> StreamJob:
    """Build a job that appends new device events from the input directory to the raw table."""
    raw_table = warehouse.raw(DEVICE_EVENT)

    def append_events(events_df: DataFrame, label: str) -> dict:
        observation = Observation()
        metric_exprs = _run_metrics(lit(None).cast("int"))
        if raw_table.has_taken(label):
            return events_df.agg(*metric_exprs).first().asDict()
        raw_table.append(events_df.observe(observation, *metric_exprs), label)
        return observation.get

    return _logged_job(
        warehouse,
        DEVICE_EVENT,
        inputs.raw_stream(DEVICE_EVENT),
        append_events,
        refreshes,
    )


def run_log(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's run log table, which has one row per non-empty sync run."""
    return warehouse.table(
        entity.department, f"{_sync_job_name(warehouse, entity)}_runs", RUN_COLUMNS
    )


def _sync_job_name(warehouse: Warehouse, entity: Entity) -> str:
    # When its target table is replaced, a job must reprocess its input from the start. A new name
    # gives it a fresh checkpoint.
    final_table = open_final_table(warehouse, entity)
    target = final_table.raw if entity is DEVICE_EVENT else final_table.log
    return f"sync_{entity.name}_{target.seed_position()}"


def _run_metrics(batch_no: Column) -> list[Column]:
    last_batch_no = F.max(batch_no).alias("last_batch_no")
    return [count("*").alias("rows_read"), last_batch_no, F.max(SENT_AT).alias(SENT_AT)]


def _logged_job(
    warehouse: Warehouse,
    entity: Entity,
    source_df: DataFrame,
    write_batch: Callable[[DataFrame, str], dict],
    refreshes: Sequence[Refresh],
) -> StreamJob:
    run_log_table = run_log(warehouse, entity)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        start_time = time.monotonic()
        metrics = write_batch(batch_df, label)
        if not metrics.get("rows_read"):
            return
        # The job refreshes afterwards anyway; doing it here includes it in the logged duration.
        for refresh in refreshes:
            refresh()
        metrics["run_seconds"] = time.monotonic() - start_time
        metric_cols = [lit(value).alias(name) for name, value in metrics.items()]
        single_row_df = warehouse.spark.range(0, 1, numPartitions=1)
        run_log_table.append(
            single_row_df.select(now().alias("finished_at"), *metric_cols), label
        )

    name = _sync_job_name(warehouse, entity)
    return StreamJob(
        warehouse, name, source_df, process_batch, entity.refresh_minutes, refreshes
    )
