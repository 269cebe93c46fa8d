"""Parquet tables for job output that support reads during writes and safe retries after a crash.

Parquet files are immutable, so each write goes to a new ``batch=...`` folder, which is committed
once Spark writes its ``_SUCCESS`` marker. DataFrames with a ``part`` column are partitioned by it,
and later writes can overwrite individual partitions. A read is a plain scan of each partition's
latest folder. Only one application may write to a table at a time; a lock serialises its writes.
"""

import math
import threading
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Folder
from tillhouse.functions.convert import conform_to_schema
from tillhouse.schema import Columns, to_ddl, empty_dataframe

PARTITION_COLUMN = "part"
# Separator between the labels of a write that consumes several inputs.
ALSO = "~"
FEWEST_PARTS_PER_SCAN, MOST_SCANS = 16, 64


class Batch(NamedTuple):
    """One ``replace``, ``append`` or ``rewrite``, with an optional label ``<job>.<step>``."""

    number: int
    kind: str
    label: str

    @classmethod
    def of_path(cls, relative_path: str) -> "Batch":
        number, kind, label = (
            relative_path.split("/")[0].removeprefix("batch=").split("-", 2)
        )
        return cls(int(number), kind, label)

    @property
    def folder(self) -> str:
        return f"batch={self.number:09d}-{self.kind}-{self.label}"

    @property
    def labels(self) -> dict[str, str]:
        """The label of each input, keyed by job."""
        return {label.partition(".")[0]: label for label in self.label.split(ALSO)}


class Table:
    """A table with a fixed schema, stored in a folder.

    A write may carry a label that identifies its input, such as a streaming micro-batch. Each label
    is written only once until the table is replaced, so replaying that input is idempotent.

    ``select_exprs`` is an optional SQL projection applied to the stored columns on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        after_write: Callable[["Table"], None] = lambda table: None,
        select_exprs: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self.after_write = after_write
        self.spark, self.path, self.columns = spark, self._folder.path, columns
        self.shown = select_exprs
        self.lock = threading.RLock()

    def batches(self) -> list[Batch]:
        """Return the committed batches from the last ``replace`` onwards, in write order."""
        return _active_batches(self._complete())

    def position(self) -> int:
        """Return the latest committed batch number, which grows with each write, or 0 if none."""
        return max((batch.number for batch in self.batches()), default=0)

    def seed_position(self) -> int:
        """Return the position of the last ``replace``, or 0 if there is none."""
        return sum(batch.number for batch in self.batches() if batch.kind == "replace")

    def last_step(self, job: str) -> str | None:
        """Return the step from the job's latest ``<job>.<step>`` label, if any."""
        labels = [batch.labels[job] for batch in self.batches() if job in batch.labels]
        return labels[-1].partition(".")[2] if labels else None

    def partitions(self, after: int = 0, up_to: float = float("inf")) -> dict[str, str]:
        """Map each partition written in the position range ``(after, up_to]`` to its data folder.

        An unpartitioned write counts as one partition, named by its index among such batches.
        """
        partition_folders = self._current(
            [batch for batch in self._complete() if batch.number <= up_to]
        )
        return {
            name: f"{self.path}/{folder}"
            for name, folder in partition_folders.items()
            if Batch.of_path(folder).number > after
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.read_stored(partitions)
        return df.selectExpr(*self.shown) if self.shown else df

    def read_stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        partition_folders = self.partitions()
        return self.scan(
            path
            for name, path in partition_folders.items()
            if partitions is None or name in partitions
        )

    def read_batches(self, batches: Iterable[Batch]) -> DataFrame:
        return self.scan(f"{self.path}/{batch.folder}" for batch in batches)

    def read_labelled(self, label: str) -> DataFrame | None:
        """Read the rows written under ``label``, or return None if no batch has that label."""
        matching_batches = [batch for batch in self.batches() if batch.label == label]
        return self.read_batches(matching_batches) if matching_batches else None

    def scan(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := list(folders)):
            return empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        are_partitions = all(
            path.rpartition("/")[2].startswith(f"{PARTITION_COLUMN}=")
            for path in folders
        )
        groups = self.in_groups(folders) if are_partitions else [folders]
        return reduce(
            lambda left, right: left.union(right),
            (reader.parquet(*group) for group in groups),
        )

    def in_groups(self, partitions: Iterable[str]) -> list[list[str]]:
        """Split partitions into groups of about two per core, each to be scanned separately.

        Spark distributes each scan across the cores. A single scan of a large, highly compressed
        table would give each task so many rows that a pre-write sort or aggregation spills to disk.
        """
        partitions, num_cores = (
            sorted(partitions),
            self.spark.sparkContext.defaultParallelism,
        )
        group_size = max(
            2 * num_cores,
            FEWEST_PARTS_PER_SCAN,
            math.ceil(len(partitions) / MOST_SCANS),
        )
        return [
            partitions[start : start + group_size]
            for start in range(0, len(partitions), group_size)
        ]

    def replace(self, df: DataFrame, label: str = "") -> None:
        with self.lock:
            self._write(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        with self.lock:
            if not self.has_taken(label):
                self._write(df.drop(PARTITION_COLUMN), "append", label)

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], label: str = ""
    ) -> None:
        """Overwrite the given partitions with ``df``. Those that receive no rows become empty."""
        with self.lock:
            if not self.has_taken(label):
                self._write(df, "rewrite", label, partitions)

    def has_taken(self, label: str) -> bool:
        return bool(label) and any(
            label in (b.label, *b.labels.values()) for b in self.batches()
        )

    def unneeded_folders(self) -> list[str]:
        """Return the folders superseded by later writes, relative to the table path.

        Folders superseded by the latest write are retained for in-flight readers. Also retained are
        the last ``replace`` and, to detect replays, the batch with each job's latest label.
        """
        batches = self._complete()
        active_batches = _active_batches(batches)
        retained_folders = {
            *self._current(batches).values(),
            *self._current(batches[:-1]).values(),
        }
        latest_batch_by_job = {
            job: batch for batch in active_batches for job in batch.labels
        }
        seed_batches = set(active_batches[:1])
        retained_batches = {
            *map(Batch.of_path, retained_folders),
            *latest_batch_by_job.values(),
            *seed_batches,
        }
        stale_partition_paths = [
            path
            for path in self._parts(retained_batches - seed_batches)
            if path not in retained_folders
        ]
        return [
            batch.folder for batch in batches if batch not in retained_batches
        ] + stale_partition_paths

    def _complete(self) -> list[Batch]:
        return sorted(map(Batch.of_path, self._folder.matching("batch=*/_SUCCESS")))

    def _parts(self, batches: Iterable[Batch]) -> list[str]:
        selected_batches = set(batches)
        partition_paths = self._folder.matching(f"batch=*/{PARTITION_COLUMN}=*")
        return sorted(
            path for path in partition_paths if Batch.of_path(path) in selected_batches
        )

    def _current(self, batches: list[Batch]) -> dict[str, str]:
        active_batches = _active_batches(batches)
        partition_paths = self._parts(active_batches)
        partitioned_batches = set(map(Batch.of_path, partition_paths))
        unpartitioned_batches = [
            batch
            for batch in active_batches
            if batch not in partitioned_batches and batch.kind != "rewrite"
        ]
        latest_path_by_partition = {
            path.rpartition("=")[2]: path for path in partition_paths
        }
        return {
            f"write{index}": batch.folder
            for index, batch in enumerate(unpartitioned_batches)
        } | latest_path_by_partition

    def _write(
        self, df: DataFrame, kind: str, label: str, partitions: Collection[str] = ()
    ) -> None:
        # Include uncommitted batches when numbering so that no write reuses another's folder.
        existing_batch_numbers = [
            Batch.of_path(path).number for path in self._folder.matching("batch=*")
        ]
        batch = Batch(max(existing_batch_numbers, default=0) + 1, kind, label)
        self._folder.note_created(batch.folder)
        for partition in partitions:
            self._folder.make(f"{batch.folder}/{PARTITION_COLUMN}={partition}")
        partition_schema = (
            {PARTITION_COLUMN: "string"} if PARTITION_COLUMN in df.columns else {}
        )
        writer = conform_to_schema(
            df, {**self.columns, **partition_schema}
        ).write.partitionBy(*partition_schema)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        # Parquet v2 delta-encodes ids and timestamps too high in cardinality to dictionary-encode.
        writer.option("parquet.writer.version", "PARQUET_2_0")
        writer.parquet(f"{self.path}/{batch.folder}", mode="append", compression="zstd")
        self.after_write(self)
        if existing_batch_numbers and kind != "append":
            for folder in self.unneeded_folders():
                self._folder.remove_if_created(folder)


def _active_batches(batches: list[Batch]) -> list[Batch]:
    replace_indices = [
        index for index, batch in enumerate(batches) if batch.kind == "replace"
    ]
    return batches[max(replace_indices, default=0) :]
