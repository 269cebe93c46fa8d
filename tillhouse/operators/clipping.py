"""Sigma clipping: iteratively remove outliers that are far from their group's mean.

Spark aggregates each group's remaining values into a bounded number of equal-width buckets with
exact sums. A grouped UDF then clips whole buckets as long as the bounds fall between them. When a
bound falls inside a bucket, the next pass re-buckets the narrower range. Clipping uses only integer
arithmetic, so a value exactly on a bound is always kept. It usually converges in one or two passes.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from tillhouse.operators.bags import union_all
from tillhouse.operators.joins import look_up
from tillhouse.session import materialize

BUCKETS_PER_GROUP = 2**18

_STATE_SCHEMA = (
    "label string, low bigint, high bigint, values bigint, rounds int, settled boolean, "
    "kept bigint, mean double, deviation double"
)


def sigma_clip(
    df: DataFrame, sigmas: int = 3, buckets: int = BUCKETS_PER_GROUP
) -> DataFrame:
    """Sigma-clip ``value`` (non-null bigint) per ``label`` (non-null string) until convergence.

    Returns one row per label with the input count (``values``), the retained count (``kept``), the
    number of iterations that removed outliers (``rounds``), and the ``mean`` and population
    standard ``deviation`` of the retained values.
    """
    value_counts = df.groupBy("label", "value").agg(F.count("*").alias("copies"))
    histogram = materialize(value_counts, "histogram")
    pending = histogram.groupBy("label").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("copies").alias("values"),
        lit(0).alias("rounds"),
    )
    results = []
    while not results or not pending.isEmpty():
        grouped = _aggregate_buckets(histogram, pending, buckets).groupBy("label")
        state = materialize(
            grouped.applyInArrow(_make_clip_function(sigmas), _STATE_SCHEMA), "clipping"
        )
        results.append(state.filter("settled"))
        pending = state.filter("NOT settled").select(
            "label", "low", "high", "values", "rounds"
        )
    return union_all(results).select(
        "label", "values", "kept", "rounds", "mean", "deviation"
    )


def _aggregate_buckets(
    histogram: DataFrame, bounds: DataFrame, buckets: int
) -> DataFrame:
    """Compute sums per bucket, relative to its start so that squares don't overflow a decimal."""
    remaining = look_up(histogram, bounds, ["label"]).filter(
        "value BETWEEN low AND high"
    )
    low = col("low").cast("decimal(20,0)")
    width = call_function("div", col("high") - low, lit(buckets)) + 1
    offset = (col("value") - low) % width
    return (
        remaining.withColumn("offset", offset)
        .groupBy(
            "label", "values", "rounds", (col("value") - col("offset")).alias("start")
        )
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            F.sum("copies").alias("copies"),
            F.sum(col("offset") * col("copies")).alias("offsets"),
            F.sum(col("offset") * col("offset") * col("copies")).alias("squares"),
        )
    )


def _make_clip_function(sigmas: int) -> Callable[[pa.Table], pa.Table]:
    """Build the grouped UDF. Closures pickle by value, so executors don't need this package."""

    def clip(group: pa.Table) -> pa.Table:
        stats = group.sort_by("least").to_pydict()
        mins = stats["least"]
        maxes = stats["most"]
        rounds = stats["rounds"][0]
        columns = [
            map(int, stats[name]) for name in ("start", "copies", "offsets", "squares")
        ]
        moments = [
            (
                count,
                start * count + offset_sum,
                start * (start * count + 2 * offset_sum) + sum_sq,
            )
            for start, count, offset_sum, sum_sq in zip(*columns)
        ]
        prefix_sums = [list(accumulate(moment, initial=0)) for moment in zip(*moments)]

        first, end, low, high = 0, len(mins), mins[0], maxes[-1]
        while True:
            n, total, sum_sq = (moment[end] - moment[first] for moment in prefix_sums)
            scaled_variance = n * sum_sq - total * total
            margin = math.isqrt(sigmas * sigmas * scaled_variance)
            low = max(low, -((margin - total) // n))
            high = min(high, (total + margin) // n)
            if converged := low <= mins[first] and maxes[end - 1] <= high:
                break
            rounds += 1
            first, end = bisect_left(maxes, low), bisect_right(mins, high)
            if mins[first] < low or maxes[end - 1] > high:
                break

        return pa.table(
            {
                "label": [stats["label"][0]],
                "low": [low],
                "high": [high],
                "values": [stats["values"][0]],
                "rounds": pa.array([rounds], pa.int32()),
                "settled": [converged],
                "kept": [n],
                "mean": [total / n],
                "deviation": [math.sqrt(scaled_variance) / n],
            }
        )

    return clip
