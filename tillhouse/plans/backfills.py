"""Backfill final tables from the captured raw tables, individually or all at once."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.governance.masks import COMPANY_ADMIN
from tillhouse.sources.inputs import Inputs
from tillhouse.warehouse.build import build
from tillhouse.warehouse.finals import backfill
from tillhouse.warehouse.layout import Warehouse


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load, backfill and publish the warehouse, returning row counts per final table and view."""
    roles = {spark.sparkContext.sparkUser(): COMPANY_ADMIN}
    return build(Warehouse.scratch(spark), Inputs(spark, folder), roles)


def backfill_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete, deduplicated sales, rounding price and total to whole numbers."""
    return _run_backfill(spark, folder, entities.SALE)


def backfill_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete, deduplicated stores, splitting phone into number and extension."""
    return _run_backfill(spark, folder, entities.STORE)


def backfill_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete, deduplicated campaigns."""
    return _run_backfill(spark, folder, entities.CAMPAIGN)


def backfill_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete, deduplicated employees, splitting phone and dropping salary."""
    return _run_backfill(spark, folder, entities.EMPLOYEE)


def backfill_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete, deduplicated attendance records."""
    return _run_backfill(spark, folder, entities.ATTENDANCE)


def backfill_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill deduplicated reviews, parsing dates, fixing scores and filling missing comments."""
    return _run_backfill(spark, folder, entities.REVIEW)


def backfill_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill complete expense claims, preserving duplicates and capping amounts."""
    return _run_backfill(spark, folder, entities.EXPENSE)


def backfill_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all revenue entries, parsing and capping amounts and setting invalid ones to zero."""
    return _run_backfill(spark, folder, entities.REVENUE)


def backfill_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all device events, adding a load timestamp."""
    return _run_backfill(spark, folder, entities.DEVICE_EVENT)


def _run_backfill(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, entity, Inputs(spark, folder).raw(entity))
    return warehouse.final(entity).read()
