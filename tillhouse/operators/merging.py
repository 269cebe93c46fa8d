"""Key-based merges and deletes, implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, min_by, struct, when

from tillhouse.entities import Entity
from tillhouse.functions.rows import all_not_null
from tillhouse.operators.bags import expand_copies, net_changes, union_all
from tillhouse.operators.counting import entries
from tillhouse.operators.joins import without_keys
from tillhouse.schema import Columns
from tillhouse.sources.changes import as_inserts, is_delete, is_insert

CHANGE_METADATA_COLUMNS = {
    "batch_no": "bigint",
    "change_action": "string",
    "is_update": "boolean",
}

# Seed rows, followed by rows loaded from files, are treated as inserts in two synthetic batches
# that sort before every real batch.
_SEED_BATCH_NO = -(2**31) - 2
LOADED_BATCH_NO = _SEED_BATCH_NO + 1


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``, adding the key's row count as ``candidates``."""
    return (
        df.groupBy(*key)
        .agg(min_by(struct(*df.columns), order_by).alias("best"), count("*").alias("n"))
        .select("best.*", col("n").alias("candidates"))
    )


def delete_matching(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Remove all target rows whose key appears in a DELETE change."""
    return without_keys(target, changes.filter(is_delete()), key)


def change_columns(entity: Entity) -> Columns:
    return {**entity.final_columns, **CHANGE_METADATA_COLUMNS}


def clean_changes(entity: Entity, changes: DataFrame) -> DataFrame:
    """Filter to the changes the entity accepts and clean their row images to the final schema."""
    return changes.filter(entity.accepts_change()).select(
        *entity.cleaned(), *CHANGE_METADATA_COLUMNS
    )


def as_seed(df: DataFrame) -> DataFrame:
    """Convert final table rows into the initial INSERT batch of a change history."""
    return as_inserts(df).withColumns(
        {"batch_no": lit(_SEED_BATCH_NO), "is_update": lit(False)}
    )


def merge_history(entity: Entity, history: DataFrame) -> DataFrame:
    """Compute the current table state from a history of seed rows and cleaned changes.

    Batches apply in ascending order. Within a batch, a DELETE or an update's INSERT deletes the
    existing rows for its key; a key with no rows then takes the batch's preferred INSERT. Each key
    thus resolves to the first insert at or after its last delete, which takes a single pass for any
    number of batches. Null keys never match: their INSERTs are appended and their DELETEs ignored.
    """
    key = entity.key
    columns = list(entity.final_columns)
    batch_no = col("batch_no")
    seed = history.filter(batch_no == _SEED_BATCH_NO)
    changes = history.filter(batch_no != _SEED_BATCH_NO)
    deletes_key = is_delete() | (is_insert() & col("is_update"))
    retained = without_keys(seed, changes.filter(deletes_key), key)

    preferred_insert = min_by(
        struct(*columns), when(is_insert(), entity.merge_preference())
    )
    per_batch = (
        changes.filter(all_not_null(key))
        .groupBy(*key, batch_no)
        .agg(bool_or(deletes_key).alias("clears"), preferred_insert.alias("best"))
    )
    # From here on, each key has one row per batch regardless of how many changes it had.
    last_delete_batch = F.max(when(col("clears"), batch_no).otherwise(_SEED_BATCH_NO))
    inserted = (
        per_batch.withColumn(
            "last_clearing", last_delete_batch.over(Window.partitionBy(*key))
        )
        .filter(col("best").isNotNull() & (batch_no >= col("last_clearing")))
        .groupBy(*key)
        .agg(min_by("best", batch_no).alias("row"))
        .select("row.*")
    )
    null_key_inserts = changes.filter(is_insert() & ~all_not_null(key))
    return union_all(
        [retained, without_keys(inserted, retained, key), null_key_inserts]
    ).select(*columns)


def stage_net_changes(
    entity: Entity, changes: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Build staging entries from the net changes, excluding rows with a null required column."""
    return entries(
        entity,
        net_changes(changes.filter(all_not_null(required_cols)), entity.raw_columns),
    )


def delete_then_append(
    entity: Entity, target: DataFrame, staged: DataFrame
) -> DataFrame:
    """Remove all rows whose key has a staged DELETE, then append staged INSERTs with no nulls."""
    action = col("metadata_action")
    retained = without_keys(target, staged.filter(action == "DELETE"), entity.key)
    inserts = staged.filter((action == "INSERT") & all_not_null(entity.final_columns))
    return retained.unionByName(
        expand_copies(inserts.select(*entity.final_columns, "copies"))
    )
