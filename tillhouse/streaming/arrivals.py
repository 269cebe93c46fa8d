"""Streaming ingestion of landed files into raw tables, final tables and dashboard tiles.

The streams only load raw tables. Each downstream table tracks its own position in its source
table, so it also picks up rows loaded by other jobs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import dashboard
from tillhouse.entities import DEVICE_EVENT, SALE, STORE, Entity
from tillhouse.operators.bundles import summed
from tillhouse.session import concurrently, scratch
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import Refresh, StreamJob
from tillhouse.streaming.summaries import PRODUCT_SALES
from tillhouse.streaming.sync import seed_if_new
from tillhouse.warehouse.derived import follow, recompute_if_stale
from tillhouse.warehouse.finals import open_final_table
from tillhouse.warehouse.layout import SHARED_SCHEMA, Warehouse
from tillhouse.warehouse.loads import load_new_files, store_captured
from tillhouse.warehouse.table import Table

POLL_MINUTES = 1

_STATUS_COLUMNS = dict.fromkeys(["events", *dashboard.EVENT_TYPES], "bigint")


def ingest_job(
    warehouse: Warehouse,
    inputs: Inputs,
    *entities: Entity,
    then: Sequence[Refresh] = ()
) -> StreamJob:
    """Build a job that loads the entities' new files into raw tables. No other files are read."""
    stage_names = [entity.name for entity in entities]

    def load_batch(batch_df: DataFrame, label: str) -> None:
        tasks = [
            partial(load_new_files, warehouse, entity, batch_df, label)
            for entity in entities
        ]
        concurrently(warehouse.spark, tasks)

    files_df = inputs.file_stream(stage_names)
    return StreamJob(
        warehouse,
        "_".join(["ingest", *stage_names]),
        files_df,
        load_batch,
        POLL_MINUTES,
        then,
    )


def arrivals_job(
    warehouse: Warehouse,
    inputs: Inputs,
    *entities: Entity,
    then: Sequence[Refresh] = ()
) -> StreamJob:
    """Seed the entities' tables if needed and build an ingest job that refreshes final tables."""
    setup_tasks = [
        partial(seed_if_new, warehouse, inputs, entity) for entity in entities
    ]
    setup_tasks += [
        partial(store_captured, warehouse, entity, inputs.raw(entity))
        for entity in entities
        if entity is not DEVICE_EVENT
    ]
    concurrently(warehouse.spark, setup_tasks)
    refresh_tasks = [open_final_table(warehouse, entity).refresh for entity in entities]
    refresh_final_tables = partial(concurrently, warehouse.spark, refresh_tasks)
    return ingest_job(warehouse, inputs, *entities, then=[refresh_final_tables, *then])


def product_tile_table(warehouse: Warehouse) -> Table:
    columns = {"store_id": "string", "product": "string", "units_sold": "bigint"}
    return warehouse.table(SHARED_SCHEMA, "product_units", columns)


def refresh_product_tile(warehouse: Warehouse) -> None:
    PRODUCT_SALES.refresh(warehouse)
    sales_table = PRODUCT_SALES.table(warehouse)
    stores_table = warehouse.final(STORE)
    with scratch(warehouse.spark, "listings") as materialize:
        recompute_if_stale(
            product_tile_table(warehouse),
            [sales_table, stores_table],
            lambda: dashboard.product_units(
                sales_table.read(), stores_table.read(), summed, materialize
            ),
        )


def sales_arrivals_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build a job that ingests sales and store files, then refreshes the product tile."""
    refresh_tile = partial(refresh_product_tile, warehouse)
    return arrivals_job(warehouse, inputs, SALE, STORE, then=[refresh_tile])


def device_tile_table(warehouse: Warehouse) -> Table:
    return warehouse.table(SHARED_SCHEMA, "device_status", _STATUS_COLUMNS)


def refresh_device_tile(warehouse: Warehouse) -> None:
    """Count the events processed since the last refresh, then sum the per-run counts."""
    counts_table = warehouse.table(
        DEVICE_EVENT.department, "device_status_by_run", _STATUS_COLUMNS
    )
    follow(counts_table, warehouse.final(DEVICE_EVENT), dashboard.device_status)
    sum_exprs = [F.sum(name).alias(name) for name in _STATUS_COLUMNS]
    recompute_if_stale(
        device_tile_table(warehouse),
        [counts_table],
        lambda: counts_table.read().agg(*sum_exprs),
    )


def device_arrivals_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build a job that ingests device event files, then refreshes the device status tile."""
    refresh_tile = partial(refresh_device_tile, warehouse)
    return arrivals_job(warehouse, inputs, DEVICE_EVENT, then=[refresh_tile])
