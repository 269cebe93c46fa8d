"""Keep derived tables up to date with their source tables.

A derived table's labels record the source positions it has processed. A refresh is therefore
idempotent, is a no-op when the sources are unchanged, and picks up writes from any job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.warehouse.table import PARTITION_COLUMN, Table


def follow(
    target: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh the target from source data written since the last refresh.

    If ``transform`` assigns its rows to the source's partitions, the matching target partitions are
    overwritten. Otherwise the rows are appended, so the source must be append-only.
    """
    with source.lock, target.lock:
        last_position = int(target.last_step("upto") or 0)
        position = source.position()
        if last_position == position:
            return
        is_full_refresh = not last_position or source.seed_position() > last_position
        label = f"upto.{position}"
        changed_partitions = source.partitions(
            after=0 if is_full_refresh else last_position, up_to=position
        )
        result_df = transform(source.scan(changed_partitions.values()))
        if is_full_refresh:
            target.replace(result_df, label)
        elif PARTITION_COLUMN in result_df.columns:
            target.rewrite(result_df, changed_partitions, label)
        else:
            target.append(result_df, label)


def recompute_if_stale(
    target: Table, sources: Sequence[Table], compute: Callable[[], DataFrame]
) -> None:
    """Replace the target if any source has changed, provided all sources have been written."""
    with target.lock:
        positions = [source.position() for source in sources]
        source_version = "_".join(map(str, positions))
        if all(positions) and source_version != target.last_step("from"):
            target.replace(compute(), f"from.{source_version}")
