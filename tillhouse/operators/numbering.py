"""Assign consecutive row numbers without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.operators.joins import look_up
from tillhouse.session import materialize


def numbered(df: DataFrame, output_col: str, start: int) -> DataFrame:
    """Add a column of consecutive numbers beginning at ``start``, in no particular row order."""
    # Materialize once: these ids are nondeterministic and may change if a task is recomputed.
    id_cols = {"task": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed = materialize(df.withColumns(id_cols), "numbered")
    partitions = indexed.groupBy("task").agg(
        count("*").alias("size"), F.min("place").alias("lowest")
    )
    preceding_count = F.sum("size").over(Window.orderBy("task")) - col("size")
    offsets = partitions.select(
        "task", (start + preceding_count - col("lowest")).alias("shift")
    )
    row_number = (col("place") + col("shift")).alias(output_col)
    return look_up(indexed, offsets, ["task"]).select(row_number, *df.columns)
