"""Exports for external consumers. Exported files never contain unmasked sensitive values."""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Folder
from tillhouse.functions.convert import conform_to_schema
from tillhouse.governance.views import (
    SALES_WITH_STORE,
    STORE_PERFORMANCE,
    FinalTableReader,
    View,
)
from tillhouse.schema import empty_dataframe
from tillhouse.warehouse.table import PARTITION_COLUMN

# Maps each source table's path to its position when the export was written.
SourceState = Mapping[str, int]


@dataclass(frozen=True)
class Share:
    """A consumer and the single view they are allowed to access."""

    consumer: str
    view: View


SUBSIDIARY_A = Share("subsidiary_a", SALES_WITH_STORE)
SUBSIDIARY_B = Share("subsidiary_b", STORE_PERFORMANCE)
SHARES = {share.consumer: share for share in (SUBSIDIARY_A, SUBSIDIARY_B)}


class ShareExport:
    """The current snapshot of a share, stored as plain Parquet in ``<folder>/<consumer>/<view>``.

    Grant the consumer access to ``<folder>/<consumer>`` only. A new snapshot is staged outside that
    directory and swapped in once complete. Snapshots written by earlier runs are never deleted;
    they are archived in ``<folder>/_replaced``, which the consumer can't access.
    """

    def __init__(self, spark: SparkSession, share: Share, folder: str):
        self.spark, self.view = spark, share.view
        self._root = Folder(spark, folder)
        self._name = f"{share.consumer}/{share.view.name}"
        self.path = f"{self._root.path}/{self._name}"
        self._state: SourceState = {}
        self._files: set[str] = set()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def source_state(self) -> SourceState:
        """Return the source positions, or ``{}`` if the files aren't those this instance wrote."""
        return self._state if self._files_in(self._name) == self._files else {}

    def write(self, read_final: FinalTableReader) -> None:
        """Overwrite the export. Consumers have no role, so all masks apply."""
        self.write_masked(self.view.rows(read_final, role=None), {})

    def write_masked(
        self,
        masked_df: DataFrame,
        source_state: SourceState,
        retained_partitions: Collection[str] = (),
    ) -> None:
        """Overwrite the export with already masked view rows and record their source state.

        If there is a ``part`` column, its value prefixes the file names. The next write by this
        instance can then reuse the files of ``retained_partitions`` and supply only the other rows.
        """
        with self._unfinished() as staging_dir:
            self._write_flat(masked_df, staging_dir)
            if retained_partitions:
                self._swap_files(staging_dir, retained_partitions)
            else:
                self._swap_folder(staging_dir)
        self._state, self._files = source_state, self._files_in(self._name)

    @contextmanager
    def _unfinished(self) -> Iterator[str]:
        """Yield a temporary path that the consumer can't access, and clean it up on exit."""
        temp_dir = f"_unfinished/{self._name}-{uuid.uuid4().hex}"
        self._root.note_created(temp_dir)
        try:
            yield temp_dir
        finally:
            self._root.remove_if_created(temp_dir)

    def _write_flat(self, df: DataFrame, output_dir: str) -> None:
        root = self._root
        partition_schema = (
            {PARTITION_COLUMN: "string"} if PARTITION_COLUMN in df.columns else {}
        )
        writer = conform_to_schema(df, {**self.view.columns, **partition_schema}).write
        writer.partitionBy(*partition_schema).parquet(
            f"{root.path}/{output_dir}", compression="zstd"
        )
        # Flatten the directories so partition discovery doesn't add a column the view doesn't have.
        for partition_dir in root.matching(f"{output_dir}/{PARTITION_COLUMN}=*"):
            for file in self._files_in(partition_dir):
                root.move(
                    f"{partition_dir}/{file}",
                    f"{output_dir}/{partition_dir.rpartition('=')[2]}.{file}",
                )
            root.remove_if_created(partition_dir)
        if not self._files_in(output_dir):
            empty_dataframe(self.spark, self.view.columns).write.parquet(
                f"{root.path}/{output_dir}", "append"
            )

    def _swap_folder(self, staging_dir: str) -> None:
        root = self._root
        root.remove_if_created(self._name)
        if root.has(self._name):
            root.move(self._name, f"_replaced/{self._name}-{uuid.uuid4().hex}")
        root.move(staging_dir, self._name)
        root.note_created(self._name)

    def _swap_files(
        self, staging_dir: str, retained_partitions: Collection[str]
    ) -> None:
        root = self._root
        # Move the export aside during the swap so the consumer never lists a partial snapshot.
        with self._unfinished() as temp_dir:
            root.move(self._name, temp_dir)
            for file in self._files:
                if file.partition(".")[0] not in retained_partitions:
                    root.remove_if_created(f"{temp_dir}/{file}")
            for file in self._files_in(staging_dir):
                root.move(f"{staging_dir}/{file}", f"{temp_dir}/{file}")
            root.move(temp_dir, self._name)

    def _files_in(self, directory: str) -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in self._root.matching(f"{directory}/[^_]*")
        }
