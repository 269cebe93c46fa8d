"""Sort key expressions for selecting the top-ranked row per group with an aggregate.

``min_by(row, build_sort_key(...))`` is partially aggregated before the shuffle, so a hot key
shuffles only one row per task. Nulls sort last in both directions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, try_subtract


def lowest(name: str) -> list[Column]:
    """Sort values in ascending order. Strings compare by code point."""
    return [col(name).isNull(), col(name)]


def highest(name: str) -> list[Column]:
    """Sort numbers in descending order."""
    # Negating the minimum bigint overflows, so rank it after other numbers but before nulls.
    negated = try_subtract(lit(0), col(name))
    return [col(name).isNull(), negated.isNull(), negated]


def latest(name: str) -> list[Column]:
    """Sort dates or timestamps in descending order."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return [col(name).isNull(), epoch - col(name).cast("timestamp_ntz")]


def build_sort_key(*criteria: list[Column]) -> Column:
    """Build a struct that is smallest for the top-ranked row. Later criteria break ties."""
    sort_exprs = [expr for criterion in criteria for expr in criterion]
    return struct(*[expr.alias(f"rank_{i}") for i, expr in enumerate(sort_exprs)])
