"""Equi-joins between a large, possibly skewed table and a right side with one row per join key.

Spark broadcasts the right side if it is small enough. Otherwise it shuffles both sides and AQE
splits skewed partitions. That optimization requires both inputs to come directly from a shuffle,
however, and a side already grouped by the join key isn't shuffled again. These helpers therefore
drop null keys from the right side and join on null-safe equality. The result matches a plain
equi-join, but the right side gets its own shuffle, so a hot key can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.rows import all_not_null


def look_up(rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df`` on ``key``. Its columns are null for unmatched rows."""
    return _join(rows, lookup_df, key, "left")


def with_keys(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys_df`` (semi join). Keys containing a null never match."""
    return _join(rows, keys_df.select(*key).distinct(), key, "left_semi")


def without_keys(rows: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key isn't in ``keys_df`` (anti join). Keys containing a null never match."""
    return _join(rows, keys_df.select(*key).distinct(), key, "left_anti")


def find_new_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of a small source whose key isn't in a large target, preserving duplicates."""
    # Filter the target to the source's keys first to avoid shuffling the rest of it.
    return without_keys(source, with_keys(target, source, key), key)


def _join(rows: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    aliases = {name: f"side_{name}" for name in key}
    right = right.filter(all_not_null(key)).withColumnsRenamed(aliases)
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(right, condition, how).drop(*aliases.values())
