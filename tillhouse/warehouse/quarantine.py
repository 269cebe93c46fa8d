"""Quarantine rejected raw rows so that data owners can fix and resend them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, when

from tillhouse.entities import Entity
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import Table


def quarantine_table(warehouse: Warehouse, entity: Entity) -> Table:
    columns = {**entity.raw_columns, "missing_columns": "array<string>"}
    return warehouse.table(entity.department, f"{entity.raw_table}_quarantine", columns)


def quarantine_rejects(warehouse: Warehouse, entity: Entity, raw_df: DataFrame) -> None:
    """Overwrite the quarantine table with the rows a backfill rejects and their missing columns."""
    missing_column_exprs = [
        when(~entity.has_value(name), name) for name in entity.required
    ]
    rejected_df = raw_df.filter(~entity.is_complete())
    quarantine_df = rejected_df.withColumn(
        "missing_columns", array_compact(array(*missing_column_exprs))
    )
    quarantine_table(warehouse, entity).replace(quarantine_df)
