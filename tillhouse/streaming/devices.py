"""Live device event metrics, computed as stateful streaming aggregations.

Neither aggregation uses a watermark: devices report days late or with their clocks reset, and those
events must still be counted. State is one small row per hour and event type, or per device.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    hour,
    make_dt_interval,
    min_by,
    struct,
    when,
)

from tillhouse.analytics.devices import is_error_event, filter_valid_events
from tillhouse.entities import DEVICE_EVENT
from tillhouse.functions.ordering import highest, latest, lowest, build_sort_key
from tillhouse.operators.joins import without_keys
from tillhouse.session import scratch
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import StreamJob
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.partitions import bucket, rebalance_by_partition, choose_grain
from tillhouse.warehouse.table import PARTITION_COLUMN, Table

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

_HOURLY_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "event_type": "string",
    "events": "bigint",
}
_STATE_COLUMNS = {
    "device_id": "string",
    "last_seen": "timestamp_ntz",
    "last_event_id": "bigint",
    "last_event_type": "string",
    "events": "bigint",
    "errors": "bigint",
    "last_error_at": "timestamp_ntz",
}


def hourly_counts(events_df: DataFrame) -> DataFrame:
    """Count events per hour and event type in a batch or streaming DataFrame."""
    event_time = col("event_timestamp")
    # date_trunc would use the session time zone and shift hours that fall in its spring DST gap.
    midnight = event_time.cast("date").cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour(event_time))
    return (
        events_df.filter(event_time.isNotNull())
        .groupBy(hour_start.alias("hour_start"), "event_type")
        .agg(count("*").alias("events"))
    )


def latest_device_states(events_df: DataFrame) -> DataFrame:
    """Return each device's latest event and error metrics from a batch or streaming DataFrame."""
    newest_first = build_sort_key(
        latest("event_timestamp"), highest("event_id"), lowest("event_type")
    )
    last_event = struct(
        col("event_timestamp").alias("last_seen"),
        col("event_id").alias("last_event_id"),
        col("event_type").alias("last_event_type"),
    )
    return (
        filter_valid_events(events_df)
        .groupBy("device_id")
        .agg(
            min_by(last_event, newest_first).alias("last"),
            count("*").alias("events"),
            count_if(is_error_event()).alias("errors"),
            F.max(when(is_error_event(), col("event_timestamp"))).alias(
                "last_error_at"
            ),
        )
        .select("device_id", "last.*", "events", "errors", "last_error_at")
    )


def hourly_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        DEVICE_EVENT.department, "hourly_device_events", _HOURLY_COLUMNS
    )


def last_states_table(warehouse: Warehouse) -> Table:
    return warehouse.table(DEVICE_EVENT.department, "device_states", _STATE_COLUMNS)


def hourly_counts_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build a job that overwrites all counts each run, as they grow with time, not fleet size."""
    counts_df = hourly_counts(inputs.raw_stream(DEVICE_EVENT))
    table = hourly_counts_table(warehouse)
    minutes = DEVICE_EVENT.refresh_minutes
    return StreamJob(
        warehouse, "hourly_events", counts_df, table.replace, minutes, (), "complete"
    )


def last_states_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    """Build a job that upserts device states into affected buckets only, with off-heap state."""
    table = last_states_table(warehouse)
    join_keys = ["device_id"]

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        # The state store only commits a batch, even a replayed one, once all its rows are computed.
        with scratch(warehouse.spark, "device-states") as materialize:
            updates_df = materialize(updates_df)
            if not table.position():
                grain = choose_grain(
                    DEVICE_EVENT, updates_df.count(), warehouse.rows_per_partition
                )
                initial_df = updates_df.withColumn(
                    PARTITION_COLUMN, bucket("device_id", grain)
                )
                table.replace(rebalance_by_partition(initial_df), f"buckets.{grain}")
                return
            partition_expr = bucket("device_id", int(table.last_step("buckets")))
            (partitions,) = updates_df.agg(collect_set(partition_expr)).first()
            merged_df = without_keys(
                table.read(partitions), updates_df, join_keys
            ).unionByName(updates_df)
            table.rewrite(
                rebalance_by_partition(
                    merged_df.withColumn(PARTITION_COLUMN, partition_expr)
                ),
                partitions,
                label,
            )

    states_df = latest_device_states(inputs.raw_stream(DEVICE_EVENT))
    minutes = DEVICE_EVENT.refresh_minutes
    return StreamJob(
        warehouse,
        "device_states",
        states_df,
        upsert_batch,
        minutes,
        (),
        "update",
        _ROCKSDB_SETTINGS,
    )
