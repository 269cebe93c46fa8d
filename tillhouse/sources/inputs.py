"""Access to the input directory: raw table snapshots, the change feed and staged files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from tillhouse.entities import Entity
from tillhouse.files import Folder
from tillhouse.operators.numbering import numbered
from tillhouse.schema import Columns, to_ddl
from tillhouse.sources.changes import FEED_COLUMNS, as_feed, get_entity_changes
from tillhouse.sources.landing import FILE_COLUMNS, read_landed_files

CHANGE_FEED = "raw_changes"
LANDED_FILES = "stage_files"
# Streaming column holding the source file's modification time, in epoch microseconds.
SENT_AT = "sent_at_micros"


@dataclass(frozen=True)
class Inputs:
    """Reader for ``<folder>/<table>.parquet`` files or directories, using explicit schemas.

    Attributes:
        landing: Landing directory of CSV and JSON files, with one subdirectory per stage. If
            unset, staged files are read from the ``stage_files`` table, which has one row per file.
        files_per_run: Maximum number of input files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    landing: str | None = None
    files_per_run: int | None = None

    def raw(self, entity: Entity) -> DataFrame:
        return self._read(entity.raw_table, entity.raw_columns)

    def raw_stream(self, entity: Entity) -> DataFrame:
        return self._stream(entity.raw_table, entity.raw_columns)

    def final(self, entity: Entity) -> DataFrame:
        """Return the entity's cleaned rows, computed on read rather than materialized."""
        return entity.final_rows(self.raw(entity))

    def feed(self) -> DataFrame:
        """Read the full change feed, with each row image in a struct named after its entity."""
        return self._read(CHANGE_FEED, FEED_COLUMNS)

    def append_to_feed(
        self, entity: Entity, changes_df: DataFrame, batch_no: int
    ) -> None:
        """Append a change batch, assigning IDs that continue from the feed's maximum ID."""
        name, max_id = f"{CHANGE_FEED}.parquet", 0
        if Folder(self.spark, self.folder).has(name):
            (max_id,) = self.feed().agg(zeroifnull(F.max("change_id"))).first()
        batch_df = numbered(
            as_feed(entity, changes_df, batch_no), "change_id", max_id + 1
        )
        batch_df.write.parquet(f"{self.folder}/{name}", mode="append")

    def sent_after(self, entity: Entity, cutoff_micros: int) -> DataFrame:
        """Read the entity's changes or events, opening only files modified after the cutoff."""
        is_new = unix_micros("_metadata.file_modification_time") > cutoff_micros
        if entity.name in FEED_COLUMNS:
            return get_entity_changes(entity, self.feed().filter(is_new))
        return self.raw(entity).filter(is_new)

    def changes(self, entity: Entity) -> DataFrame:
        return get_entity_changes(entity, self.feed())

    def change_stream(self, entity: Entity) -> DataFrame:
        return get_entity_changes(
            entity, self._stream(CHANGE_FEED, FEED_COLUMNS), SENT_AT
        )

    def files(self) -> DataFrame:
        if self.landing:
            return read_landed_files(self.spark.read, self.landing)
        return self._read(LANDED_FILES, FILE_COLUMNS)

    def file_stream(self, stages: Sequence[str]) -> DataFrame:
        """Stream files arriving in the given stages. Other stages are pruned at scan time."""
        if self.landing:
            return read_landed_files(self._stream_reader(), self.landing, stages)
        files_df = self._stream(LANDED_FILES, FILE_COLUMNS).drop(SENT_AT)
        return files_df.filter(col("stage_name").isin(*stages))

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def _stream(self, table: str, columns: Columns) -> DataFrame:
        name = f"{table}.parquet"
        if Folder(self.spark, self.folder).has_file(name):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            name = "{" + name + "}"
        df = (
            self._stream_reader()
            .schema(to_ddl(columns))
            .parquet(f"{self.folder}/{name}")
        )
        return df.withColumn(SENT_AT, unix_micros("_metadata.file_modification_time"))

    def _stream_reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self.files_per_run:
            reader = reader.option("maxFilesPerTrigger", self.files_per_run)
        return reader
