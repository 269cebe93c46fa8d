"""Streaming aggregates and exports, each triggered once to process all available input."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.governance.shares import SUBSIDIARY_A, SUBSIDIARY_B, ShareExport, Share
from tillhouse.session import new_work_path
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming import arrivals, devices, exports, summaries
from tillhouse.warehouse.layout import Warehouse


def sales_files_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed sales and store files and return the updated product dashboard tile."""
    warehouse = Warehouse.scratch(spark)
    arrivals.sales_arrivals_job(warehouse, Inputs(spark, folder)).run_once()
    return arrivals.product_tile_table(warehouse).read()


def device_files_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed event files and return the updated device status dashboard tile."""
    warehouse = Warehouse.scratch(spark)
    arrivals.device_arrivals_job(warehouse, Inputs(spark, folder)).run_once()
    return arrivals.device_tile_table(warehouse).read()


def stream_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all sales changes and return each store's sales totals and last sale date."""
    warehouse = Warehouse.scratch(spark)
    summaries.store_totals_job(warehouse, Inputs(spark, folder)).run_once()
    return summaries.store_totals_table(warehouse).read()


def stream_attendance_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all attendance changes, however late they arrive, and return the daily counts."""
    warehouse = Warehouse.scratch(spark)
    summaries.DAILY_ATTENDANCE.job(warehouse, Inputs(spark, folder)).run_once()
    return summaries.DAILY_ATTENDANCE.table(warehouse).read()


def stream_performance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all revenue, store and sales changes and return subsidiary B's masked export."""
    return _run_live_export(spark, folder, SUBSIDIARY_B)


def keep_sales_share_current(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all sales and store changes and return subsidiary A's export, one masked snapshot."""
    return _run_live_export(spark, folder, SUBSIDIARY_A)


def stream_hourly_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count device events per hour and type, including late-arriving events."""
    warehouse = Warehouse.scratch(spark)
    devices.hourly_counts_job(warehouse, Inputs(spark, folder)).run_once()
    return devices.hourly_counts_table(warehouse).read()


def stream_device_last_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event and error metrics for each device."""
    warehouse = Warehouse.scratch(spark)
    devices.last_states_job(warehouse, Inputs(spark, folder)).run_once()
    return devices.last_states_table(warehouse).read()


def _run_live_export(spark: SparkSession, folder: str, share: Share) -> DataFrame:
    export = ShareExport(spark, share, new_work_path(spark, "exports"))
    exports.start_export_sync(
        Warehouse.scratch(spark), Inputs(spark, folder), export, once=True
    )
    return export.read()
