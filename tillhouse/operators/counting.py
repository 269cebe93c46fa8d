"""Change data capture based on a signed count for each distinct raw row.

A staging entry consists of a cleaned row, the fingerprint of its raw row and a signed ``copies``
count. A row is active while its counts sum to more than zero. Sums are commutative and associative,
so ordering and batching don't affect the result, and tables without a unique id need no special case.

Fingerprints don't compress and can be larger than the rest of a narrow row. Entries may therefore
also store their *originals*, the raw values of the columns that cleaning modifies. They can then be
aggregated and rewritten without the fingerprint, which is recomputed from the originals on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillhouse.entities import Entity
from tillhouse.functions.rows import fingerprint, fingerprint_sql
from tillhouse.operators.bundles import summed
from tillhouse.schema import Columns
from tillhouse.sources.changes import as_inserts, sign


def can_store_originals(entity: Entity) -> bool:
    """Return False if the final table drops a column (e.g. salary), as entries must not store it."""
    return entity.raw_columns.keys() <= entity.final_columns.keys()


def entry_columns(entity: Entity) -> Columns:
    """Return the storage schema of a staging entry."""
    metadata = {
        "metadata_action": "string",
        "record_hash": "string",
        "copies": "bigint",
    }
    originals = {
        alias: entity.raw_columns[name] for name, alias in _originals(entity).items()
    }
    return {**entity.final_columns, **metadata, **originals}


def entry_select_exprs(entity: Entity) -> list[str]:
    """Return the SQL expressions that project stored entries to the schema exposed to readers."""
    hash_expr = "record_hash"
    if can_store_originals(entity):
        derived_hash = fingerprint_sql(entity.raw_columns, _originals(entity))
        hash_expr = f"coalesce(record_hash, {derived_hash}) AS record_hash"
    return [*entity.final_columns, "metadata_action", hash_expr, "copies"]


def entries(
    entity: Entity, counted_changes: DataFrame, store_originals: bool = False
) -> DataFrame:
    """Build staging entries from raw row images with ``change_action`` and ``copies`` columns."""
    original_cols = [
        when(lit(store_originals), col(n)).alias(alias)
        for n, alias in _originals(entity).items()
    ]
    return counted_changes.select(
        *entity.cleaned(),
        col("change_action").alias("metadata_action"),
        fingerprint(entity.raw_columns).alias("record_hash"),
        (sign() * col("copies")).cast("bigint").alias("copies"),
        *original_cols,
    )


def seed_entries(
    entity: Entity,
    raw: DataFrame,
    store_originals: bool = False,
    cluster_col: str | None = None,
) -> DataFrame:
    """Build one INSERT entry per distinct complete raw row, clustered by ``cluster_col``."""
    columns = [*entity.raw_columns, cluster_col] if cluster_col else entity.raw_columns
    complete = raw.filter(entity.is_complete()).select(*columns, lit(1).alias("copies"))
    return entries(
        entity, as_inserts(summed(complete, ["copies"], cluster_col)), store_originals
    )


def change_entries(
    entity: Entity, changes: DataFrame, store_originals: bool = False
) -> DataFrame:
    """Build one entry per change that the entity accepts, without a shuffle."""
    accepted = changes.filter(entity.accepts_change())
    return entries(entity, accepted.withColumn("copies", lit(1)), store_originals)


def aggregate_entries(staged: DataFrame, cluster_col: str | None = None) -> DataFrame:
    """Aggregate to one entry per distinct raw row, dropping those with a net count of zero."""
    net = summed(staged.drop("metadata_action"), ["copies"], cluster_col).filter(
        "copies <> 0"
    )
    return net.withColumn("metadata_action", expr("if(copies > 0, 'INSERT', 'DELETE')"))


def aggregate_entries_by_originals(
    entity: Entity, staged: DataFrame, cluster_col: str
) -> DataFrame:
    """Aggregate as in :func:`aggregate_entries`, setting the fingerprints to null.

    Every entry must store its originals. Only raw rows are shuffled, and cleaning is then reapplied.
    """
    originals = _originals(entity)
    metadata_cols = ["metadata_action", "copies", cluster_col]
    raw_cols = [
        col(originals.get(name, name)).alias(name) for name in entity.raw_columns
    ]
    return aggregate_entries(
        staged.select(*raw_cols, *metadata_cols), cluster_col
    ).select(
        *entity.cleaned(),
        *metadata_cols,
        lit(None).cast("string").alias("record_hash"),
        *(col(name).alias(alias) for name, alias in originals.items()),
    )


def _originals(entity: Entity) -> dict[str, str]:
    """Map each raw column that cleaning modifies to the entry column storing its original value."""
    repaired = entity.repairs() if can_store_originals(entity) else ()
    return {name: f"raw_{name}" for name in entity.raw_columns if name in repaired}
