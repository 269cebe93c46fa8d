"""Dashboard tiles, computed directly from the raw table snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import dashboard
from tillhouse.entities import ATTENDANCE, DEVICE_EVENT, EMPLOYEE, REVENUE, SALE, STORE
from tillhouse.governance.masks import COMPANY_ADMIN
from tillhouse.governance.views import STORE_PERFORMANCE
from tillhouse.sources.inputs import Inputs


def tile_product_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per store and product, ordered by ascending store ID."""
    inputs = Inputs(spark, folder)
    return dashboard.product_units(inputs.final(SALE), inputs.final(STORE)).orderBy(
        "store_id"
    )


def tile_store_info(spark: SparkSession, folder: str) -> DataFrame:
    """List the stores in the performance view with their managers."""
    inputs = Inputs(spark, folder)
    return dashboard.store_directory(inputs.final(REVENUE), inputs.final(STORE))


def tile_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue and total sales per store from the performance view."""
    performance_df = STORE_PERFORMANCE.rows(Inputs(spark, folder).final, COMPANY_ADMIN)
    return dashboard.store_totals(performance_df)


def tile_attendance(
    spark: SparkSession,
    folder: str,
    start: date | None = date(2024, 11, 4),
    end: date | None = date(2024, 12, 29),
) -> DataFrame:
    """Count present, absent and on-leave shifts per day in a date range. None means unbounded."""
    return dashboard.daily_attendance(
        Inputs(spark, folder).final(ATTENDANCE), start, end
    )


def tile_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the final employee table."""
    return dashboard.headcount(Inputs(spark, folder).final(EMPLOYEE))


def tile_department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the final employee table by department."""
    return dashboard.headcount(Inputs(spark, folder).final(EMPLOYEE), "department")


def tile_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count device events in total and for each known event type."""
    return dashboard.device_status(Inputs(spark, folder).raw(DEVICE_EVENT))
