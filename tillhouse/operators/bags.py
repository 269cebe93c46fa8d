"""Multiset (bag) operations on tables: counting duplicates, expanding counts, diffing snapshots."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.operators.joins import look_up
from tillhouse.session import materialize
from tillhouse.sources.changes import as_deletes, as_inserts, is_delete, is_insert, sign

COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def net_changes(changes: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute net changes by cancelling matching pairs of INSERT and DELETE row images.

    Returns one row per remaining image, with its ``change_action`` and number of ``copies``.
    """
    columns = list(columns)
    net_count = col("net")
    return (
        changes.groupBy(*columns)
        .agg(F.sum(sign()).alias("net"))
        .filter(net_count != 0)
        .select(
            *columns,
            when(net_count > 0, "INSERT").otherwise("DELETE").alias("change_action"),
            F.abs(net_count).alias("copies"),
        )
    )


def expand_copies(df: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column.

    Rows with more than ``chunk_size`` copies are first chunked and repartitioned to avoid skew.
    """
    copies = col("copies")
    chunks = (
        df.filter(copies > chunk_size)
        .withColumn("done", explode(sequence(lit(0), copies - 1, lit(chunk_size))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "done")
        .withColumn("copies", least(copies - col("done"), lit(chunk_size)))
        .drop("done")
    )
    return (
        df.filter(copies <= chunk_size)
        .unionByName(chunks)
        .withColumn("copies", explode(array_repeat(lit(True), copies.cast("int"))))
        .drop("copies")
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the changes between two table snapshots, one row per inserted or deleted copy.

    Rows are compared on all columns with null-safe equality. ``is_update`` is true for changes
    whose key has both a delete and an insert.
    """
    changes = as_inserts(new_df).unionByName(as_deletes(old_df))
    diff_df = materialize(net_changes(changes, old_df.columns), "snapshot-diff")
    updated_keys = (
        diff_df.groupBy(*key_columns)
        .agg((bool_or(is_insert()) & bool_or(is_delete())).alias("is_update"))
        .filter("is_update")
    )
    return look_up(expand_copies(diff_df), updated_keys, key_columns).fillna(
        {"is_update": False}
    )
