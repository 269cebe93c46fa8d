"""Run streaming jobs on a schedule or once on demand."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import settings, new_work_path
from tillhouse.warehouse.layout import Warehouse

Refresh = Callable[[], object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch writer, and the refreshes to run after each batch.

    Spark checkpoints the offsets, starts a batch only when data is pending, and replays an
    unfinished batch on restart. ``write`` receives a label that is stable across replays and
    passes it to the tables, which use it as an idempotency key.

    Attributes:
        name: Identifies the job's checkpoint within the warehouse.
        refreshes: Callbacks that update derived tables; each is a no-op if already up to date.
        settings: Spark session settings that apply only to this stream.
    """

    warehouse: Warehouse
    name: str
    source: DataFrame
    write: Callable[[DataFrame, str], object]
    every_minutes: int
    refreshes: Sequence[Refresh] = ()
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        """Run on schedule until the returned query is stopped."""
        self._refresh()
        return self._start(processingTime=f"{self.every_minutes} minutes")

    def watch(self) -> StreamingQuery:
        """Refresh on schedule, even while the stream is idle, to pick up other jobs' loads."""
        spark = self.warehouse.spark
        ticks_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return (
            ticks_df.writeStream.option(
                "checkpointLocation", new_work_path(spark, "ticks")
            )
            .foreachBatch(lambda batch_df, batch_id: self._refresh())
            .trigger(processingTime=f"{self.every_minutes} minutes")
            .start()
        )

    def run_once(self) -> None:
        """Process all pending data and stop. If the query is already active, only refresh."""
        if self._query_name not in (
            query.name for query in self.warehouse.spark.streams.active
        ):
            self._start(availableNow=True).awaitTermination()
        self._refresh()

    @property
    def _query_name(self) -> str:
        return f"{self.name} in {self.warehouse.root}"

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.source.writeStream.queryName(self._query_name)
            .option("checkpointLocation", self.warehouse.checkpoint(self.name))
            .outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session settings when it starts.
        with settings(self.warehouse.spark, self.settings):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write(batch_df, f"{self.name}.{batch_id}")
        self._refresh()

    def _refresh(self) -> None:
        for refresh in self.refreshes:
            refresh()
