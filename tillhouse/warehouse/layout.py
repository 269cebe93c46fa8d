"""Storage layout of warehouse tables: ``<root>/<department>/<table>``."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.files import Folder
from tillhouse.governance.masks import mask_for_role
from tillhouse.operators.counting import entry_columns, entry_select_exprs
from tillhouse.schema import Columns
from tillhouse.session import new_work_path
from tillhouse.sources.stages import REPORT_COLUMNS
from tillhouse.warehouse.partitions import ROWS_PER_PARTITION, may_overlap_dates
from tillhouse.warehouse.registry import repoint
from tillhouse.warehouse.table import Table

SHARED_SCHEMA = "shared"


def base_table_name(schema: str, name: str) -> str:
    """Return the catalog name under which the unmasked base table is published."""
    return f"{schema}.{name}_stored"


class Warehouse:
    """The tables and streaming checkpoints under one root folder on shared storage.

    Every write to a published table also updates the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.rows_per_partition = rows_per_partition
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared work folder."""
        return cls(spark, new_work_path(spark, "warehouse"))

    def table(
        self, schema: str, name: str, columns: Columns, select_exprs: Sequence[str] = ()
    ) -> Table:
        path = f"{self.root}/{schema}/{name}"
        if path not in self._tables:
            after_write = partial(repoint, base_table_name(schema, name))
            new_table = Table(self.spark, path, columns, after_write, select_exprs)
            # Threads can race here, and all of them must share one Table instance and its lock.
            self._tables.setdefault(path, new_table)
        return self._tables[path]

    def raw(self, entity: Entity) -> Table:
        return self.table(
            entity.department, entity.raw_table, entity.stored_raw_columns
        )

    def load_history(self, entity: Entity) -> Table:
        """Return the load history table: one row per processed file, including failed files."""
        return self.table(
            entity.department, f"{entity.raw_table}_loads", REPORT_COLUMNS
        )

    def staging(self, entity: Entity) -> Table:
        stored_columns = entry_columns(entity)
        select_exprs = entry_select_exprs(entity)
        return self.table(
            entity.department, entity.staging_table, stored_columns, select_exprs
        )

    def final(self, entity: Entity) -> Table:
        """Return the unmasked final table. Readers should use :meth:`read` instead."""
        return self.table(entity.department, entity.final_table, entity.final_columns)

    def read(
        self,
        entity: Entity,
        role: str | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the final table with the masks for ``role`` applied.

        For date-partitioned tables, only dates from ``start`` to ``end`` (inclusive) are read.
        """
        table = self.final(entity)
        partition_folders = table.partitions().items()
        df = table.scan(
            folder
            for partition, folder in partition_folders
            if may_overlap_dates(partition, start, end)
        )
        if entity.partition_date and (start or end):
            date_col = df[entity.partition_date]
            df = df.filter(
                date_col.between(str(start or date.min), str(end or date.max))
            )
        return mask_for_role(entity, df, role)

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"
