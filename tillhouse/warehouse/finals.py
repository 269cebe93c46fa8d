"""Seed final tables and incrementally apply raw loads and changes to them.

Each mutable table has a log with the same partitioning. Changes are written to the affected log
partitions, and the matching final table partitions are then recomputed. The log also tracks the
last raw table position it consumed, so rows loaded by any job are applied as plain inserts. Every
step is idempotent, so a job can safely stop between any two steps.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, when

from tillhouse.entities import Entity
from tillhouse.operators import counting, merging
from tillhouse.operators.bags import union_all
from tillhouse.operators.bundles import cluster_by_column
from tillhouse.sources.changes import as_inserts
from tillhouse.warehouse.derived import follow
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.loads import loads_after
from tillhouse.warehouse.partitions import (
    rebalance_by_partition,
    choose_grain,
    partition_expr,
)
from tillhouse.warehouse.table import ALSO, PARTITION_COLUMN, Batch, Table

# Seed label suffix for a staging table whose entries all store their original values.
_ORIGINALS = "_originals"


class MutableFinalTable(ABC):
    """A final table that supports inserts and deletes, along with the log it is derived from."""

    def __init__(
        self, warehouse: Warehouse, entity: Entity, log: Table, seed_suffix: str = ""
    ):
        self.entity = entity
        self.log = log
        self._seed_mark = seed_suffix
        self.raw = warehouse.raw(entity)
        self.table = warehouse.final(entity)
        self._rows_per_partition = warehouse.rows_per_partition

    def seed(self, raw_df: DataFrame, raw_position: int = 0) -> None:
        """Reinitialise the log from rows that include the raw table up to ``raw_position``."""
        grain = choose_grain(self.entity, raw_df.count(), self._rows_per_partition)
        entries_df = self._seed_entries(raw_df, partition_expr(self.entity, grain))
        self.log.replace(entries_df, f"seed.{grain}_{raw_position}{self._seed_mark}")

    def needs_seed(self) -> bool:
        """Return whether the log is unseeded, or the raw table was replaced after it was read."""
        return (
            not self.log.seed_position()
            or 0 < self._raw_position() < self.raw.seed_position()
        )

    def seed_rows(self) -> DataFrame:
        return self.log.read_batches(
            b for b in self.log.batches() if b.kind == "replace"
        )

    def partition(self) -> Column:
        return partition_expr(self.entity, self._seeded_with()[0])

    def touched_partitions(self) -> Column:
        """Return an aggregate that collects the bounded set of partitions affected by changes."""
        return collect_set(when(self.entity.accepts_change(), self.partition()))

    def record(
        self, changes_df: DataFrame, partitions: Collection[str], label: str
    ) -> None:
        """Apply changes to the log, reading and writing only the affected partitions.

        Pending raw loads are included in the same write to avoid a second one.
        """
        with self.log.lock:
            if self.log.has_taken(label):
                return
            if loads := self.pending_loads():
                inserts_df, load_partitions, load_label = self._as_changes(loads)
                changes_df, partitions = union_all([changes_df, inserts_df]), {
                    *partitions,
                    *load_partitions,
                }
                label = f"{label}{ALSO}{load_label}"
            self._rewrite(changes_df, partitions, label)

    def pending_loads(self) -> list[Batch]:
        return loads_after(self.raw, self._raw_position())

    def refresh(self) -> None:
        """Apply pending raw loads to the log, then update the final table from the log."""
        with self.log.lock:
            if loads := self.pending_loads():
                self._rewrite(*self._as_changes(loads))
            follow(self.table, self.log, self._final_rows)

    def _as_changes(self, loads: list[Batch]) -> tuple[DataFrame, list[str], str]:
        """Return the loaded rows as inserts, the affected partitions and the write label."""
        change_metadata = {
            "batch_no": lit(merging.LOADED_BATCH_NO),
            "is_update": lit(False),
        }
        inserts_df = as_inserts(self.raw.read_batches(loads)).withColumns(
            change_metadata
        )
        (partitions,) = inserts_df.agg(self.touched_partitions()).first()
        return inserts_df, partitions, f"raw.{loads[-1].number}"

    def _rewrite(
        self, changes_df: DataFrame, partitions: Collection[str], label: str
    ) -> None:
        self.log.rewrite(
            self._combined(self.log.read_stored(partitions), changes_df),
            partitions,
            label,
        )

    def _seeded_with(self) -> tuple[int, int]:
        """Return the partition grain and raw table position recorded in the seed label."""
        step = self.log.last_step("seed") or f"{choose_grain(self.entity, 0)}_0"
        grain, position = step.split("_")[:2]
        return int(grain), int(position)

    def _raw_position(self) -> int:
        return int(self.log.last_step("raw") or self._seeded_with()[1])

    @abstractmethod
    def _seed_entries(self, raw_df: DataFrame, partition_col: Column) -> DataFrame:
        """Build the initial log entries from raw rows, clustered for writing."""

    @abstractmethod
    def _combined(self, entries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return complete log partitions with the changes applied, clustered for writing."""

    @abstractmethod
    def _final_rows(self, entries_df: DataFrame) -> DataFrame:
        """Derive the final rows from complete log partitions, clustered for writing."""


class CountedFinalTable(MutableFinalTable):
    """A deduplicated final table: one row per distinct raw row. Its log is the staging table."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        seed_suffix = _ORIGINALS if counting.can_store_originals(entity) else ""
        super().__init__(warehouse, entity, warehouse.staging(entity), seed_suffix)

    def _seed_entries(self, raw_df: DataFrame, partition_col: Column) -> DataFrame:
        with_partition_df = raw_df.withColumn(PARTITION_COLUMN, partition_col)
        stores_originals = self._seed_mark == _ORIGINALS
        return counting.seed_entries(
            self.entity, with_partition_df, stores_originals, PARTITION_COLUMN
        ).withColumn(PARTITION_COLUMN, partition_col)

    def _combined(self, entries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        stores_originals = (self.log.last_step("seed") or "").endswith(_ORIGINALS)
        new_entries_df = counting.change_entries(
            self.entity, changes_df, stores_originals
        )
        combined_df = entries_df.unionByName(new_entries_df).withColumn(
            PARTITION_COLUMN, self.partition()
        )
        # A single shuffle handles the aggregation, balances tasks and clusters rows by partition.
        if stores_originals:
            return counting.aggregate_entries_by_originals(
                self.entity, combined_df, PARTITION_COLUMN
            )
        return counting.aggregate_entries(combined_df, PARTITION_COLUMN)

    def _final_rows(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.filter("copies > 0").withColumn(
            PARTITION_COLUMN, self.partition()
        )


class MergedFinalTable(MutableFinalTable):
    """A final table that keeps duplicate raw rows and merges changes by key.

    The log holds the full history of each key, so the result is correct even when a change set is
    split across runs or change sets arrive out of order.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        name = f"{entity.final_table}_history"
        columns = merging.change_columns(entity)
        super().__init__(
            warehouse, entity, warehouse.table(entity.department, name, columns)
        )

    def _seed_entries(self, raw_df: DataFrame, partition_col: Column) -> DataFrame:
        return cluster_by_column(
            merging.as_seed(self.entity.final_rows(raw_df)).withColumn(
                PARTITION_COLUMN, partition_col
            ),
            PARTITION_COLUMN,
        )

    def _combined(self, entries_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        partition_col = self.partition()
        new_entries_df = merging.clean_changes(self.entity, changes_df)
        # The history is already partitioned on disk, so only the changes need a shuffle.
        return entries_df.withColumn(PARTITION_COLUMN, partition_col).unionByName(
            rebalance_by_partition(
                new_entries_df.withColumn(PARTITION_COLUMN, partition_col)
            )
        )

    def _final_rows(self, entries_df: DataFrame) -> DataFrame:
        partition_col = self.partition()
        history_df = entries_df.withColumn(PARTITION_COLUMN, partition_col)
        if self.log.position() == self.log.seed_position():
            return history_df
        merged_df = merging.merge_history(self.entity, entries_df).withColumn(
            PARTITION_COLUMN, partition_col
        )
        return cluster_by_column(merged_df, PARTITION_COLUMN, sized_like=history_df)


class AppendOnlyFinalTable:
    """A final table to which rows from the raw table are appended exactly once."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self.entity = entity
        self.raw = warehouse.raw(entity)
        self.table = warehouse.final(entity)

    def seed(self, raw_df: DataFrame, raw_position: int = 0) -> None:
        """Reinitialise from raw rows, which cover the raw table up to ``raw_position`` if given."""
        self.table.replace(self.entity.final_rows(raw_df), f"upto.{raw_position}")

    def pending_loads(self) -> list[Batch]:
        synced_position = int(self.table.last_step("upto") or 0)
        return [batch for batch in self.raw.batches() if batch.number > synced_position]

    def refresh(self) -> None:
        follow(self.table, self.raw, self.entity.final_rows)


def open_final_table(
    warehouse: Warehouse, entity: Entity
) -> MutableFinalTable | AppendOnlyFinalTable:
    if entity.collapses_copies:
        return CountedFinalTable(warehouse, entity)
    return (MergedFinalTable if entity.merge_preference else AppendOnlyFinalTable)(
        warehouse, entity
    )


def backfill(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, raw_position: int = 0
) -> None:
    """Create or replace the final table, and its log if it has one, from raw rows.

    ``raw_position`` is the last position of the warehouse's raw table included in ``raw_df``.
    """
    final_table = open_final_table(warehouse, entity)
    final_table.seed(raw_df, raw_position)
    final_table.refresh()
