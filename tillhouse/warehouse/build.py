"""Initial load: build and publish the warehouse from captured tables and landed files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.entities import DEVICE_EVENT, ENTITIES, Entity
from tillhouse.governance import catalog
from tillhouse.governance.views import SALES_WITH_STORE, STORE_PERFORMANCE
from tillhouse.operators.bags import union_all
from tillhouse.schema import empty_dataframe
from tillhouse.session import concurrently, materialize
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.stages import STAGES
from tillhouse.streaming.sync import event_capture_job
from tillhouse.warehouse.finals import backfill
from tillhouse.warehouse.layout import SHARED_SCHEMA, Warehouse
from tillhouse.warehouse.loads import reload_all_files, store_captured


def build(warehouse: Warehouse, inputs: Inputs, roles: Mapping[str, str]) -> DataFrame:
    """Create or replace every table and view, and return row counts for the consumer-facing ones.

    ``roles`` maps each user with access to unmasked values to their role.
    """
    concurrently(
        warehouse.spark,
        [partial(_build_tables, warehouse, inputs, e) for e in ENTITIES],
    )
    catalog.publish_all(warehouse, roles)

    published = [(entity.department, entity.final_table) for entity in ENTITIES]
    published += [
        (SHARED_SCHEMA, view.name) for view in (SALES_WITH_STORE, STORE_PERFORMANCE)
    ]
    counts_df = union_all(
        _count_rows(warehouse.spark, schema, name) for schema, name in published
    )
    # Materialize now, because the same names may be republished before the report is read.
    return materialize(counts_df, "published-sizes")


def rebuild_final(warehouse: Warehouse, inputs: Inputs, entity: Entity) -> None:
    """Create or replace a final table from the captured rows and all subsequent loads."""
    raw_table = warehouse.raw(entity)
    if entity is DEVICE_EVENT:
        event_capture_job(warehouse, inputs).run_once()
    else:
        store_captured(warehouse, entity, inputs.raw(entity))
    batches = raw_table.batches()
    # Read employees from the input instead of the raw table, because the fingerprints of later
    # changes include the cents that the raw table loses to rounding.
    source_df = (
        raw_table.read_batches(batches) if entity in STAGES else inputs.raw(entity)
    )
    backfill(warehouse, entity, source_df, batches[-1].number)


def _build_tables(warehouse: Warehouse, inputs: Inputs, entity: Entity) -> None:
    if entity in STAGES:
        reload_all_files(warehouse, entity, inputs.files())
    else:
        warehouse.raw(entity).replace(
            empty_dataframe(warehouse.spark, entity.stored_raw_columns)
        )
    rebuild_final(warehouse, inputs, entity)


def _count_rows(spark: SparkSession, schema: str, name: str) -> DataFrame:
    return spark.table(f"{schema}.{name}").select(
        lit(schema).alias("schema_name"),
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
    )
