"""Change data capture (CDC) feed: full row images marked INSERT or DELETE, in numbered batches.

An update is a DELETE of the old image and an INSERT of the new one, both with ``is_update`` set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.entities import CHANGING_ENTITIES, Entity
from tillhouse.schema import to_ddl

FEED_COLUMNS = {
    "change_id": "bigint",
    "batch_no": "int",
    "entity": "string",
    "change_action": "string",
    "is_update": "boolean",
} | {
    entity.name: f"struct<{to_ddl(entity.raw_columns)}>" for entity in CHANGING_ENTITIES
}


def get_entity_changes(
    entity: Entity, feed_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select an entity's changes and flatten the row image. A null image yields null columns."""
    return feed_df.filter(col("entity") == entity.name).select(
        f"{entity.name}.*", "batch_no", "change_action", "is_update", *extra_columns
    )


def as_feed(entity: Entity, changes_df: DataFrame, batch_no: int) -> DataFrame:
    """Convert an entity's changes, such as a snapshot diff, to a batch to append to the feed."""
    return changes_df.select(
        lit(batch_no).alias("batch_no"),
        lit(entity.name).alias("entity"),
        "change_action",
        "is_update",
        struct(*entity.raw_columns).alias(entity.name),
    )


def is_insert() -> Column:
    return col("change_action") == "INSERT"


def is_delete() -> Column:
    return col("change_action") == "DELETE"


def sign() -> Column:
    """Return a change's row count delta: 1 for INSERT, -1 for DELETE and 0 otherwise."""
    return when(is_insert(), 1).when(is_delete(), -1).otherwise(0)


def as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn("change_action", lit("INSERT"))


def as_deletes(df: DataFrame) -> DataFrame:
    return df.withColumn("change_action", lit("DELETE"))
