"""Per-key time series operations that avoid processing all of a hot key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.operators.bags import union_all
from tillhouse.operators.joins import look_up
from tillhouse.session import materialize


def add_next_marked_time(
    df: DataFrame, key: str, time_col: str, flag_col: str, output_col: str
) -> DataFrame:
    """Add the timestamp of the first flagged row with the same key at or after each row.

    ``df`` must have one row per key and timestamp. Each key's rows are bucketed by hour. One window
    searches within each hour, and a second searches across hours using only one row per hour.
    """
    hour = unix_date(col(time_col).cast("date")).cast("bigint") * 24 + F.hour(time_col)
    hourly = df.withColumns({"hour": hour, "mark": when(col(flag_col), col(time_col))})
    # Both windows read these rows, so materialize them to avoid computing them twice.
    hourly = materialize(hourly, "timeline")

    # Both windows sort by descending time, so their frames expand and cost O(1) per row.
    rest_of_hour = Window.partitionBy(key, "hour").orderBy(desc(time_col))
    later_hours = (
        Window.partitionBy(key)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    across_hours = (
        hourly.groupBy(key, "hour")
        .agg(F.min("mark").alias("mark"))
        .select(key, "hour", F.min("mark").over(later_hours).alias("carried"))
    )
    within_hour = hourly.withColumn(output_col, F.min("mark").over(rest_of_hour))
    return (
        look_up(
            within_hour, across_hours.filter(col("carried").isNotNull()), [key, "hour"]
        )
        .withColumn(output_col, coalesce(output_col, "carried"))
        .select(*df.columns, output_col)
    )


def find_consecutive_days(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Find maximal runs of consecutive days per key, as ``first_day``, ``last_day`` and ``days``."""
    # After deduplication, even a hot key has at most one row per calendar day.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(date_col))
    return (
        df.select(key, date_col)
        .distinct()
        .withColumn("run", unix_date(date_col) - row_number)
        .groupBy(key, "run")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            count("*").cast("int").alias("days"),
        )
        .drop("run")
    )


def sum_over_periods(
    periods: DataFrame,
    facts: DataFrame,
    key: str,
    start: str,
    end: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each distinct period, sum ``measures`` over facts with its key and a ``day`` in range.

    Both bounds are inclusive; a period that ends before it starts is empty. Each sum is the
    difference of two running totals, so overlapping periods cause no join fan-out.
    """
    opening_day = unix_date(start) - 1
    closing_day = greatest(unix_date(end), opening_day)
    boundaries = periods.select(
        "*",
        inline(
            array(
                struct(opening_day.alias("day"), lit(-1).alias("sign")),
                struct(closing_day.alias("day"), lit(1).alias("sign")),
            )
        ),
    )
    window = Window.partitionBy(key).orderBy("day")
    running_totals = (
        union_all(
            [facts.withColumn("day", unix_date("day")), boundaries.select(key, "day")]
        )
        .groupBy(key, "day")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
        .select(
            key, "day", *[F.sum(name).over(window).alias(name) for name in measures]
        )
    )
    return (
        look_up(boundaries, running_totals, [key, "day"])
        .groupBy(*periods.columns)
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in measures])
    )
