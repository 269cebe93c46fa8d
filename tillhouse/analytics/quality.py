"""Data quality reports: profiling, reconciliation, referential integrity and change summaries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    trim,
    when,
    zeroifnull,
)

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.operators.bags import union_all
from tillhouse.sources.changes import is_delete, is_insert, sign

# Each entry is (key column, parent entity, child entities that reference it).
FOREIGN_KEYS = (
    ("store_id", entities.STORE, (entities.SALE, entities.REVENUE, entities.CAMPAIGN)),
    (
        "employee_id",
        entities.EMPLOYEE,
        (entities.EXPENSE, entities.ATTENDANCE, entities.REVIEW),
    ),
    ("device_id", entities.DEVICE, (entities.DEVICE_EVENT,)),
)

_TYPED_VALUE_COLUMNS = {
    f"as_{dtype}": dtype for dtype in ("string", "bigint", "double", "date")
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank and exact distinct counts for each column of the given tables.

    Each table is scanned once and unpivoted. Values are partially aggregated before being shuffled
    across all tasks, so neither skewed values nor high-cardinality columns become a bottleneck.
    """
    table_columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_values(df, first_number=len(table_columns)))
        table_columns += [(table_name, column) for column in df.columns]
    # Add a zero-count placeholder row per column so empty tables still appear in the result.
    column_indices_df = unpivoted_dfs[0].sparkSession.range(len(table_columns))
    unpivoted_dfs.append(column_indices_df.selectExpr("int(id) AS number", "0 AS rows"))

    is_null = expr(
        " AND ".join(f"{value_column} IS NULL" for value_column in _TYPED_VALUE_COLUMNS)
    )
    table_names, column_names = (lit(list(names)) for names in zip(*table_columns))
    return (
        union_all(unpivoted_dfs)
        .groupBy("number", *_TYPED_VALUE_COLUMNS)
        .agg(F.sum("rows").alias("rows"))
        .groupBy("number")
        .agg(
            get(table_names, "number").alias("table_name"),
            get(column_names, "number").alias("column_name"),
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("nulls"),
            F.sum(when(trim("as_string") == "", col("rows")).otherwise(0)).alias(
                "blanks"
            ),
            count_if(~is_null).alias("distinct_values"),
        )
        .drop("number")
    )


def _unpivot_values(df: DataFrame, first_number: int) -> DataFrame:
    """Unpivot to one row per value with its column index. Typed columns avoid casts to string."""
    row_exprs = []
    for column_index, (name, dtype) in enumerate(df.dtypes, first_number):
        value_column = (
            f"as_{dtype}" if f"as_{dtype}" in _TYPED_VALUE_COLUMNS else "as_string"
        )
        casts = [
            f"CAST({name if c == value_column else 'NULL'} AS {t})"
            for c, t in _TYPED_VALUE_COLUMNS.items()
        ]
        row_exprs.append(", ".join([str(column_index), *casts]))
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (number, {', '.join(_TYPED_VALUE_COLUMNS)})"
    return df.selectExpr(stack_expr, "1 AS rows")


def reconcile_backfill(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return one row splitting the raw row count into rejected, duplicate and final rows."""
    row_count = col("copies")
    is_complete = entity.is_complete()
    if entity.collapses_copies:
        row_counts_df = raw.groupBy(*entity.raw_columns).agg(count("*").alias("copies"))
    else:
        row_counts_df = raw.withColumn("copies", lit(1))
    return row_counts_df.select(
        lit(entity.name).alias("entity"),
        zeroifnull(F.sum(row_count)).alias("raw_rows"),
        zeroifnull(F.sum(when(~is_complete, row_count))).alias("rejected_rows"),
        zeroifnull(F.sum(when(is_complete, row_count - 1))).alias("collapsed_rows"),
        count_if(is_complete).alias("final_rows"),
    )


def find_orphan_ids(read_raw: Callable[[Entity], DataFrame]) -> DataFrame:
    """Return raw foreign key values missing from the final parent tables, with row counts.

    ``lost_in_cleaning`` is true if the parent row was rejected and false if it never existed.
    """

    def find_orphans_for_key(
        key_column: str, parent: Entity, children: tuple[Entity, ...]
    ) -> DataFrame:
        join_key = col(key_column).alias("missing_id")
        child_keys_df = union_all(
            read_raw(child).select(lit(child.raw_table).alias("table_name"), join_key)
            for child in children
        )
        parent_keys_df = (
            read_raw(parent)
            .groupBy(join_key)
            .agg(F.max(parent.is_complete()).alias("kept"))
        )
        return (
            child_keys_df.filter(col("missing_id").isNotNull())
            .groupBy("table_name", "missing_id")
            .agg(count("*").alias("row_count"))
            .join(parent_keys_df, "missing_id", "left")
            .filter(~col("kept").eqNullSafe(True))
            .withColumn("lost_in_cleaning", col("kept").isNotNull())
            .select("table_name", "missing_id", "row_count", "lost_in_cleaning")
        )

    return union_all(find_orphans_for_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def summarize_change_sets(change_feed: DataFrame) -> DataFrame:
    """Count changes by type and net rows per entity and change set, without reading row images."""
    is_update = col("is_update")
    cumulative_window = Window.partitionBy("entity").orderBy("batch_no")
    return (
        change_feed.groupBy("entity", "batch_no")
        .agg(
            count_if(is_insert() & ~is_update).alias("inserts"),
            count_if(is_insert() & is_update).alias("updates"),
            count_if(is_delete() & ~is_update).alias("deletes"),
            F.sum(sign()).alias("net_rows"),
        )
        .withColumn("running_net_rows", F.sum("net_rows").over(cumulative_window))
    )
