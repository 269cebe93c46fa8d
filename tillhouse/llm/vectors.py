"""Helpers for validating embedding columns and converting them to normalized matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    struct,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import bounded_sample


def is_valid_vector(column: str) -> Column:
    """Return false for a vector that is null, empty or zero, or has a null or non-finite value."""
    # NaN sorts above infinity.
    max_value = array_max(column)
    min_value = array_min(column)
    infinity = float("inf")
    has_no_nulls = array_contains(column, infinity).isNotNull()
    is_valid = (
        has_no_nulls
        & (max_value < infinity)
        & (min_value > -infinity)
        & ((max_value != 0) | (min_value != 0))
    )
    return coalesce(is_valid, lit(False))


def deduplicate_by_id(df: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Return ``id`` and the given columns, keeping the maximum row for each non-null id."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    keyed_df = df.select(col(id_column).cast("bigint").alias("id"), values.alias("row"))
    deduplicated_df = (
        keyed_df.filter("id IS NOT NULL").groupBy("id").agg(F.max("row").alias("row"))
    )
    return deduplicated_df.select("id", "row.*")


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """L2-normalize vectors into float64 matrix rows, then truncate or zero-pad them to ``dim``."""
    values, offsets = arrays.unpack_lists(vectors)
    lengths = np.diff(offsets)
    dim = dim or int(lengths.max(initial=1))
    if not len(lengths):
        return np.zeros((0, dim))
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values = values.astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim))
    clipped_lengths = np.minimum(lengths, dim)
    matrix[np.arange(dim) < clipped_lengths[:, None]] = values[
        arrays.expand_ranges(offsets[:-1], clipped_lengths)
    ]
    return matrix


def sample_matrix(vectors: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` rows by ``id`` and return ``vector`` as a normalized matrix."""
    return to_normalized_matrix(
        bounded_sample(vectors.select("id", "vector"), "id", max_rows).toArrow()[
            "vector"
        ]
    )
