"""Spark catalog registration for SQL users, with one schema per department plus a shared schema.

Each stored table is registered as an external table ``<name>_stored`` and a view ``<name>`` that
applies its column masks. Publishing is only needed once: later writes update the external table's
partitions, and the view definitions never change.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.entities import ENTITIES, Entity
from tillhouse.governance.masks import build_masked_select_list
from tillhouse.governance.views import VIEWS, View
from tillhouse.schema import sql_text
from tillhouse.session import concurrently
from tillhouse.warehouse.layout import SHARED_SCHEMA, Warehouse, base_table_name
from tillhouse.warehouse.registry import register
from tillhouse.warehouse.table import Table

SCHEMAS = (*dict.fromkeys(entity.department for entity in ENTITIES), SHARED_SCHEMA)
CURRENT_ROLE_SQL = f"{SHARED_SCHEMA}.current_role()"


def publish_all(warehouse: Warehouse, roles: Mapping[str, str] | None = None) -> None:
    """Create or replace every table and view in the catalog. Unwritten tables appear empty.

    ``roles`` maps each user who may see unmasked values to their role. If omitted, existing role
    assignments are kept.
    """
    publish_views(warehouse, VIEWS, roles)
    steps = (publish_working_tables, publish_final)
    concurrently(
        warehouse.spark,
        [partial(step, warehouse, e) for e in ENTITIES for step in steps],
    )


def publish_views(
    warehouse: Warehouse, views: Sequence[View], roles: Mapping[str, str] | None = None
) -> None:
    """Publish views in the shared schema, with the schemas and final tables they depend on."""
    create_schemas(warehouse, roles)
    sources = dict.fromkeys(entity for view in views for entity in view.sources)
    concurrently(
        warehouse.spark,
        [partial(publish_final, warehouse, entity) for entity in sources],
    )
    table_names = {
        entity.name: f"{entity.department}.{entity.final_table}" for entity in sources
    }
    for view in views:
        query = f"{view.query.format(**table_names)} {view.delivery_order}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {SHARED_SCHEMA}.{view.name} AS {query}"
        )


def create_schemas(
    warehouse: Warehouse, roles: Mapping[str, str] | None = None
) -> None:
    spark = warehouse.spark
    for schema in SCHEMAS:
        location = sql_text(f"{warehouse.root}/{schema}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    if (
        roles is not None
        or spark.sql(f"SHOW USER FUNCTIONS IN {SHARED_SCHEMA} 'current_role'").isEmpty()
    ):
        assign_roles(spark, roles or {})


def assign_roles(spark: SparkSession, roles: Mapping[str, str]) -> None:
    """Define the ``current_role()`` SQL function used by masks from a user-to-role mapping."""
    when_clauses = " ".join(
        f"WHEN {sql_text(user)} THEN {sql_text(role)}" for user, role in roles.items()
    )
    role_sql = (
        f"CASE current_user() {when_clauses} END" if roles else "CAST(NULL AS STRING)"
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {CURRENT_ROLE_SQL} RETURNS STRING RETURN {role_sql}"
    )


def publish_final(warehouse: Warehouse, entity: Entity) -> None:
    """Publish the final table with columns masked according to the querying user's role."""
    select_list = build_masked_select_list(entity, CURRENT_ROLE_SQL)
    _publish_table(
        warehouse.final(entity), entity.department, entity.final_table, select_list
    )


def publish_working_tables(warehouse: Warehouse, entity: Entity) -> None:
    """Publish the raw and staging tables, which are department-owned and unmasked."""
    _publish_table(warehouse.raw(entity), entity.department, entity.raw_table)
    if entity.collapses_copies:
        _publish_table(
            warehouse.staging(entity), entity.department, entity.staging_table
        )


def _publish_table(
    table: Table, schema: str, name: str, select_list: Sequence[str] = ()
) -> None:
    base_table = base_table_name(schema, name)
    columns_sql = ", ".join(select_list or table.shown or table.columns)
    register(base_table, table)
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {columns_sql} FROM {base_table}"
    )
