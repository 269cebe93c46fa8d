"""Aggregate duplicate row counts while keeping the shuffle close to the table's size on disk.

Grouping by every column gains almost nothing from map-side aggregation, and Spark's row-based
shuffle is several times larger than the same data in Parquet. Rows are therefore hash-partitioned
into cells (buckets of bounded size), and each task shuffles a cell's rows as bundles (compressed
Parquet blobs).
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl

from tillhouse.operators.bags import expand_copies

CELL_BYTES = 64 << 20
# Above this many cells, a bundle may contain too few rows to offset its metadata overhead.
MAX_CELLS = 4096

Sizes = dict[str | None, int]


def grouped(
    rows: DataFrame, count_cols: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`summed` with a plain ``groupBy``. Prefer this when there are few groups."""
    key_cols = [name for name in rows.columns if name not in (*count_cols, *greatest)]
    sums = [F.sum(name).alias(name) for name in count_cols]
    return rows.groupBy(*key_cols).agg(
        *sums, *(F.max(name).alias(name) for name in greatest)
    )


def summed(
    rows: DataFrame,
    count_cols: Sequence[str],
    together: str | None = None,
    sized_like: DataFrame | None = None,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Sum ``count_cols``, grouping by all non-aggregated columns.

    Row equality matches ``groupBy``. This call eagerly scans the input once to size the cells.

    Args:
        together: A string column of bounded cardinality to cluster by, such as a partition column.
            Rows with the same value are placed in as few tasks as their size allows.
        sized_like: A similarly sized DataFrame to use for the size estimate, if cheaper to scan.
        greatest: Date or integer columns to aggregate with ``max``.
    """
    figures = dict.fromkeys(count_cols, "sum") | dict.fromkeys(greatest, "max")
    key_cols = [name for name in rows.columns if name not in figures]
    grouped_df = grouped(rows, count_cols, greatest)
    sizes = _estimate_bytes_by(rows if sized_like is None else sized_like, together)
    if not sizes or _count_full_cells(sizes) > MAX_CELLS:
        return grouped_df.hint("rebalance", together) if together else grouped_df

    # Arrow compares doubles bitwise, so normalize signed zeros and NaNs first.
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    normalized = {
        name: nanvl(col(name) + 0.0, lit(float("nan"))) for name in double_cols
    }
    widened = [
        col(name).cast(dtype) for name, dtype in grouped_df.dtypes if name in figures
    ]
    rows = rows.withColumns(normalized).select(*key_cols, *widened)
    return _aggregate_in_cells(rows, figures, together, sizes)


def cluster_by_column(
    rows: DataFrame, together: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Cluster rows by the ``together`` column as in :func:`summed`, preserving duplicates.

    ``sized_like`` must contain every value of that column that appears in ``rows``.
    """
    sizes = _estimate_bytes_by(rows if sized_like is None else sized_like, together)
    if not sizes or _count_full_cells(sizes) > MAX_CELLS:
        return rows.hint("rebalance", together)
    # Shuffle duplicates as a single row with a count, so they can never overflow a cell.
    counted = rows.withColumn("copies", lit(1).cast("bigint"))
    return expand_copies(
        _aggregate_in_cells(counted, {"copies": "sum"}, together, sizes)
    )


def _aggregate_in_cells(
    rows: DataFrame, figures: Mapping[str, str], together: str | None, sizes: Sizes
) -> DataFrame:
    """Aggregate the ``figures`` columns, which must come last, grouping bitwise on the rest."""
    key_cols = [name for name in rows.columns if name not in figures]
    count_cols = [name for name, agg in figures.items() if agg == "sum"]
    groups = list(sizes)
    num_cells = np.array([size // CELL_BYTES + 1 for size in sizes.values()])
    cell_offsets = np.cumsum(num_cells) - num_cells
    max_buffer_bytes = CELL_BYTES
    # Larger tables have more cells and thus smaller bundles, which raises the per-row cost of
    # dictionary-encoding ids. Sorted ids delta-encode well at any bundle size.
    id_encoding = {
        name: "DELTA_BYTE_ARRAY" for name, dtype in rows.dtypes[:1] if dtype == "string"
    }
    encodings = {
        "column_encoding": id_encoding,
        "use_dictionary": [name for name in rows.columns if name not in id_encoding],
    }

    # Nested functions are pickled by value, so executors don't need this package installed.
    def aggregate_table(table: pa.Table) -> pa.Table:
        group_cols = [name for name in table.column_names if name not in figures]
        columns = dict(zip(table.column_names, table.columns))
        # Arrow's integer sums wrap on overflow. Decimal sums are exact, and the cast back raises.
        int_cols = [name for name in count_cols if table[name].type == pa.int64()]
        upcast = pa.table(
            columns | {name: table[name].cast(pa.decimal128(38)) for name in int_cols}
        )
        aggregated = upcast.group_by(group_cols, use_threads=False).aggregate(
            list(figures.items())
        )
        results = {
            n: aggregated[f"{n}_{agg}"].cast(table[n].type)
            for n, agg in figures.items()
        }
        return pa.table({name: aggregated[name] for name in group_cols} | results)

    def encode_bundles(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aggregate_table(pa.Table.from_batches(batches)).combine_chunks()
        group_values = pa.array(groups, pa.string())
        group_idx = (
            pc.index_in(table[together], group_values).to_numpy() if together else 0
        )
        cells = (
            cell_offsets[group_idx]
            + table["row_hash"].to_numpy() % num_cells[group_idx]
        )
        id_order = pc.sort_indices(table[key_cols[0]]).to_numpy()
        order = id_order[np.argsort(cells[id_order], kind="stable")]
        table = table.drop_columns("row_hash").take(order)
        for cell, start, size in zip(
            *np.unique(cells[order], True, return_counts=True)
        ):
            sink = pa.BufferOutputStream()
            cell_rows = table.slice(start, size)
            pq.write_table(
                cell_rows, sink, compression="zstd", write_statistics=False, **encodings
            )
            yield pa.record_batch(
                {"cell": [int(cell)], "bundle": [sink.getvalue().to_pybytes()]}
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= max_buffer_bytes:
                yield from encode_bundles(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield from encode_bundles(buffered)

    def merge_bundles(cell: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(bundle.as_buffer()))
            for bundle in cell["bundle"]
        )
        merged = aggregate_table(
            pa.concat_tables(file.read(use_threads=False) for file in files)
        )
        # Sorted rows compress better, and small batches limit JVM direct memory usage.
        return pa.Table.from_batches(
            merged.sort_by(key_cols[0]).to_batches(max_chunksize=10_000)
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # By default Spark would size partitions by compressed bytes, giving each far too many rows.
    num_partitions = max(
        _count_full_cells(sizes), min(int(num_cells.sum()), 2 * parallelism)
    )
    return (
        rows.withColumn("row_hash", F.hash(*key_cols))
        .mapInArrow(encode_partition, "cell bigint, bundle binary")
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(merge_bundles, rows.schema.toNullable())
    )


def _count_full_cells(sizes: Sizes) -> int:
    return sum(sizes.values()) // CELL_BYTES


def _estimate_bytes_by(rows: DataFrame, group_col: str | None) -> Sizes:
    """Estimate in-memory bytes per value of ``group_col``, or in total if it is None."""
    lengths = [
        f"zeroifnull(octet_length({name}))"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = expr(" + ".join([f"{8 * len(rows.columns)}L", *lengths]))
    return dict(rows.groupBy(group_col or lit("")).agg(F.sum(row_bytes)).collect())
