"""Seed the final tables and stream all pending changes into them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import entities
from tillhouse.analytics.reconciliation import rows_per_id
from tillhouse.entities import CHANGING_ENTITIES, Entity
from tillhouse.operators.bags import union_all
from tillhouse.session import concurrently
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.stages import STAGES
from tillhouse.streaming.arrivals import ingest_job
from tillhouse.streaming.progress import sync_lag, sync_summary
from tillhouse.streaming.sync import SYNCED_ENTITIES, sync
from tillhouse.warehouse.build import rebuild_final
from tillhouse.warehouse.layout import Warehouse


def sync_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final sales table. A row is retained while at least one raw copy exists."""
    return _run_sync(spark, folder, entities.SALE)


def sync_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final store table, splitting phone numbers."""
    return _run_sync(spark, folder, entities.STORE)


def sync_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final campaign table."""
    return _run_sync(spark, folder, entities.CAMPAIGN)


def sync_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final employee table, splitting phone numbers and dropping salary."""
    return _run_sync(spark, folder, entities.EMPLOYEE)


def sync_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final attendance table. Shifts have no ID, so rows are matched on all columns."""
    return _run_sync(spark, folder, entities.ATTENDANCE)


def sync_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final review table. New reviews require a comment and a valid date."""
    return _run_sync(spark, folder, entities.REVIEW)


def sync_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final expense table, merging every change batch on expense ID."""
    return _run_sync(spark, folder, entities.EXPENSE)


def sync_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the final revenue table, merging every change batch on revenue ID."""
    return _run_sync(spark, folder, entities.REVENUE)


def promote_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw device events into the processed table, appending each event once."""
    return _run_sync(spark, folder, entities.DEVICE_EVENT)


def sync_all_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the eight CDC tables concurrently and report their row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    sync(warehouse, Inputs(spark, folder), once=True)
    return sync_summary(warehouse, CHANGING_ENTITIES)


def files_and_changes_to_finals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end and return a per-ID summary of the nine final tables.

    Seed the tables from the raw snapshots, ingest staged files as inserts, then apply the change
    feed. The three steps are separate jobs that share state only through the warehouse.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    concurrently(
        spark, [partial(rebuild_final, warehouse, inputs, e) for e in SYNCED_ENTITIES]
    )
    ingest_job(
        warehouse, inputs, *(e for e in SYNCED_ENTITIES if e in STAGES)
    ).run_once()
    sync(warehouse, inputs, SYNCED_ENTITIES, once=True)
    return union_all(rows_per_id(e, warehouse.final(e).read()) for e in SYNCED_ENTITIES)


def report_sync_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Run all nine syncs without seeding and report backlog, duration and timeliness."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    sync(warehouse, inputs, SYNCED_ENTITIES, once=True, seed=False)
    return sync_lag(warehouse, inputs, SYNCED_ENTITIES)


def _run_sync(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    sync(warehouse, Inputs(spark, folder), [entity], once=True)
    return warehouse.final(entity).read()
