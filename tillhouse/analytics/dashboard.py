"""Company dashboard tiles, computed from the final tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.entities import ATTENDANCE, DEVICE_EVENT, EMPLOYEE, REVENUE, SALE, STORE
from tillhouse.governance.views import STORE_IDENTITY_COLUMNS, STORE_PERFORMANCE
from tillhouse.operators.bundles import grouped
from tillhouse.operators.joins import look_up
from tillhouse.session import Store

# Map each output column to the value it counts. Other spellings are counted only in totals.
ATTENDANCE_STATUSES = {"present": "Present", "absent": "Absent", "on_leave": "On Leave"}
EVENT_TYPES = {
    "login": "Login",
    "error": "Error",
    "shutdown": "Shutdown",
    "device_check": "Device Check",
    "maintenance": "Maintenance",
}


def build_indicator_columns(
    column: str, values: Mapping[str, str]
) -> dict[str, Column]:
    """Return an indicator for each named value: 1 where ``column`` matches exactly, else 0."""
    return {
        name: col(column).eqNullSafe(value).cast("int")
        for name, value in values.items()
    }


def _count_by_value(column: str, values: Mapping[str, str]) -> list[Column]:
    return [
        F.sum(flag).alias(name)
        for name, flag in build_indicator_columns(column, values).items()
    ]


def product_units(
    sales: DataFrame,
    stores: DataFrame,
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame] = grouped,
    materialize: Store = lambda df: df,
) -> DataFrame:
    """Return units sold per store and product, matching the sales view.

    The view repeats each sale once per matching store row. Multiplying the sums by the store's
    row count gives the same totals without joining individual sales.

    Args:
        aggregate: Sums the units. ``summed`` shuffles far less data but scans the sales twice.
        materialize: Writes out the stores that have multiple rows. This gives Spark accurate size
            statistics, so it can broadcast them instead of shuffling the aggregates again.
    """
    units_df = aggregate(
        sales.select("store_id", "product", "quantity_sold"), ["quantity_sold"]
    )
    store_counts_df = stores.groupBy("store_id").agg(count("*").alias("listings"))
    units_sold = col("quantity_sold") * coalesce("listings", lit(1))
    return look_up(
        units_df, materialize(store_counts_df.filter("listings > 1")), ["store_id"]
    ).select("store_id", "product", units_sold.alias("units_sold"))


def store_directory(revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the ID, manager and name for each store performance row, without reading sales."""
    revenue_stores_df = revenue.select(
        col("store_id").alias("booked_store_id")
    ).distinct()
    store_details_df = stores.select(*STORE_IDENTITY_COLUMNS).distinct()
    return (
        revenue_stores_df.join(
            store_details_df, col("booked_store_id") == col("store_id"), "left"
        )
        .select(*STORE_IDENTITY_COLUMNS)
        .distinct()
        .select("store_id", "store_manager", "store_name")
    )


def store_totals(store_performance: DataFrame) -> DataFrame:
    return store_performance.select("total_revenue", "total_sale", "store_id")


def daily_attendance(
    attendance: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count shifts per day, in total and by status, within an optional inclusive date range."""
    if start is not None:
        attendance = attendance.filter(col("date_atten") >= start)
    if end is not None:
        attendance = attendance.filter(col("date_atten") <= end)
    return attendance.groupBy("date_atten").agg(
        count("*").alias("total"), *_count_by_value("status", ATTENDANCE_STATUSES)
    )


def headcount(employees: DataFrame, *group_columns: str) -> DataFrame:
    """Count employee rows, optionally grouped by ``group_columns``."""
    return employees.groupBy(*group_columns).agg(count("*").alias("employees"))


def device_status(events: DataFrame) -> DataFrame:
    """Return one row with the count of events with a device ID and a count per known type."""
    return events.agg(
        count("device_id").alias("events"), *_count_by_value("event_type", EVENT_TYPES)
    )


# Each tile builder takes a function that reads masked final tables, such as ``Warehouse.read``.
TILES = {
    "product-units": lambda read: product_units(read(SALE), read(STORE)),
    "store-info": lambda read: store_directory(read(REVENUE), read(STORE)),
    "store-totals": lambda read: store_totals(STORE_PERFORMANCE.over(read)),
    "attendance": lambda read, *date_range: daily_attendance(
        read(ATTENDANCE), *date_range
    ),
    "headcount": lambda read: headcount(read(EMPLOYEE)),
    "department-headcount": lambda read: headcount(read(EMPLOYEE), "department"),
    "device-status": lambda read: device_status(read(DEVICE_EVENT)),
}
