"""Individual change data capture steps, for data repairs and ad hoc runs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.finance import deduplicate_claims
from tillhouse.entities import ATTENDANCE, EMPLOYEE, EXPENSE, REVIEW, SALE, Entity
from tillhouse.functions.rows import fingerprint
from tillhouse.operators import counting, merging
from tillhouse.operators.joins import find_new_rows
from tillhouse.sources.inputs import Inputs
from tillhouse.warehouse.layout import Warehouse

EMPLOYEE_IDENTITY = ("employee_id", "dob", "email", "phone")
REQUIRED_SALE_COLUMNS = ("sales_id", "store_id", "product", "quantity_sold")


def fingerprint_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Add a hash of all columns to each raw review."""
    raw = Inputs(spark, folder).raw(REVIEW)
    return raw.withColumn("record_hash", fingerprint(REVIEW.raw_columns))


def dedupe_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest claim per expense id, breaking ties by highest amount."""
    return deduplicate_claims(Inputs(spark, folder).raw(EXPENSE))


def stage_unseen_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Append attendance changes that aren't already staged and return the staging table."""
    inputs = Inputs(spark, folder)
    staging = Warehouse.scratch(spark).staging(ATTENDANCE)
    staging.replace(counting.seed_entries(ATTENDANCE, inputs.raw(ATTENDANCE)))
    source = counting.change_entries(ATTENDANCE, inputs.changes(ATTENDANCE))
    staging.append(
        find_new_rows(source, staging.read(), ["record_hash", "metadata_action"])
    )
    return staging.read().drop("copies")


def delete_reviews_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all reviews from the final table whose employee id appears in a DELETE."""
    inputs = Inputs(spark, folder)
    retained = merging.delete_matching(
        inputs.final(REVIEW), inputs.changes(REVIEW), ["employee_id"]
    )
    return _stored(Warehouse.scratch(spark), REVIEW, retained)


def delete_employees_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Remove final employee rows that match a DELETE on id, date of birth, email and phone."""
    inputs = Inputs(spark, folder)
    changes = merging.clean_changes(EMPLOYEE, inputs.changes(EMPLOYEE))
    retained = merging.delete_matching(
        inputs.final(EMPLOYEE), changes, EMPLOYEE_IDENTITY
    )
    return _stored(Warehouse.scratch(spark), EMPLOYEE, retained)


def apply_staged_sales_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stage net sales changes and apply them to the final table: delete by id, then append."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    staging = warehouse.staging(SALE)
    staging.append(
        merging.stage_net_changes(SALE, inputs.changes(SALE), REQUIRED_SALE_COLUMNS)
    )
    merged = merging.delete_then_append(SALE, inputs.final(SALE), staging.read())
    return _stored(warehouse, SALE, merged)


def _stored(warehouse: Warehouse, entity: Entity, df: DataFrame) -> DataFrame:
    warehouse.final(entity).replace(df)
    return warehouse.final(entity).read()
