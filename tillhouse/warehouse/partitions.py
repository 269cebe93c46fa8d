"""Assign partitions from row values alone, so a change record determines its own partition.

Tables with a business date are partitioned into date periods; the rest are hash-bucketed by id. The
*grain* (days per period or number of buckets) is chosen from the table's size when it is seeded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from tillhouse.entities import Entity
from tillhouse.warehouse.table import PARTITION_COLUMN

ROWS_PER_PARTITION = 1_000_000
MAX_PERIOD_DAYS = 64
FEWEST_BUCKETS, MOST_BUCKETS = 4, 4096


def choose_grain(
    entity: Entity, row_count: int, rows_per_partition: int = ROWS_PER_PARTITION
) -> int:
    """Choose a grain that targets ``rows_per_partition``, assuming dated rows span about a year."""
    target_partitions = max(row_count // rows_per_partition, 1)
    if entity.partition_date:
        return min(max(366 // target_partitions, 1), MAX_PERIOD_DAYS)
    return min(max(target_partitions, FEWEST_BUCKETS), MOST_BUCKETS)


def partition_expr(entity: Entity, grain: int) -> Column:
    """Return the partition value of a raw or final row. Cleaning preserves the source column."""
    if entity.partition_date:
        return period_label(entity.partition_date, grain)
    return bucket(entity.id_column, grain)


def bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("string")


def period_label(column: str, period_days: int) -> Column:
    """Return the first and last day of a date's period as ``yyyy-MM-dd_yyyy-MM-dd``."""
    period_start = date_sub(column, pmod(unix_date(column), lit(period_days)))
    min_date, max_date = (lit(str(day)).cast("date") for day in (date.min, date.max))
    return concat_ws(
        "_",
        greatest(period_start, min_date),
        least(period_start + (period_days - 1), max_date),
    )


def may_overlap_dates(partition: str, start: date | None, end: date | None) -> bool:
    """Return False only if the partition is a period entirely outside the date range."""
    period_start, is_period, period_end = partition.partition("_")
    return not is_period or (
        str(start or date.min) <= period_end and period_start <= str(end or date.max)
    )


def rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Cluster rows by partition for writing; Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)
