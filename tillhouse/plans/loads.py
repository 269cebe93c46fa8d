"""Inspect staged files and load them into raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.sources import inspection
from tillhouse.sources.external import ExternalTable
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.stages import bad_values, validate_files
from tillhouse.streaming.arrivals import ingest_job
from tillhouse.warehouse.build import rebuild_final
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.loads import load_new_files, reload_all_files


def list_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in every stage with their size, checksum and arrival time."""
    return inspection.list_files(Inputs(spark, folder).files())


def infer_stage_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each stage's column names and types, with a file count per column."""
    return inspection.infer_schemas(Inputs(spark, folder).files())


def scan_whole_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record in the JSON stages as one JSON value, including undeclared fields."""
    return inspection.whole_records(Inputs(spark, folder).files())


def validate_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report what a load would accept, skip or reject for each staged file."""
    return validate_files(Inputs(spark, folder).files())


def list_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the file, record and column of every staged value that fails type conversion."""
    return bad_values(Inputs(spark, folder).files())


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged files that duplicate an earlier file under a new path and would load again."""
    return inspection.resent_files(Inputs(spark, folder).files())


def load_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw sales from staged CSV files. Any conversion error rejects the whole file."""
    return _run_append_load(spark, folder, entities.SALE)


def load_campaigns_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw campaigns from staged CSV files, rounding budgets to whole numbers."""
    return _run_append_load(spark, folder, entities.CAMPAIGN)


def load_expenses_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw expense claims from staged CSV files, allowing multiline comments."""
    return _run_append_load(spark, folder, entities.EXPENSE)


def load_revenue_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw revenue entries from staged unquoted CSV files, keeping amounts as strings."""
    return _run_append_load(spark, folder, entities.REVENUE)


def load_stores_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw stores from staged JSON files, processing each file once."""
    return _run_append_load(spark, folder, entities.STORE)


def load_attendance_json(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw attendance table from an external table over staged JSON files."""
    return _run_overwrite_load(spark, folder, entities.ATTENDANCE)


def load_reviews_json(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw review table from an external table over staged JSON files."""
    return _run_overwrite_load(spark, folder, entities.REVIEW)


def load_employees_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw employees from Parquet, matching columns by name and rounding salaries."""
    external_table = ExternalTable(
        entities.EMPLOYEE, Inputs(spark, folder).raw(entities.EMPLOYEE)
    )
    raw_table = Warehouse.scratch(spark).raw(entities.EMPLOYEE)
    raw_table.replace(external_table.rows)
    return raw_table.read()


def load_device_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the final device inventory from the raw snapshot and staged files, without cleaning."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    device = entities.DEVICE
    load_new_files(warehouse, device, inputs.files())
    rebuild_final(warehouse, inputs, device)
    return warehouse.final(device).read()


def ingest_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw device events from staged JSON files, skipping bad records."""
    warehouse = Warehouse.scratch(spark)
    ingest_job(warehouse, Inputs(spark, folder), entities.DEVICE_EVENT).run_once()
    return warehouse.raw(entities.DEVICE_EVENT).read()


def _run_append_load(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_new_files(warehouse, entity, Inputs(spark, folder).files())
    return warehouse.raw(entity).read()


def _run_overwrite_load(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    reload_all_files(warehouse, entity, Inputs(spark, folder).files())
    return warehouse.raw(entity).read()
