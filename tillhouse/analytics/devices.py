"""Reports on the device fleet and its events."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.analytics.dashboard import EVENT_TYPES
from tillhouse.functions.rows import all_not_null
from tillhouse.operators.timelines import add_next_marked_time

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
HLL_PRECISION = 14


def is_error_event() -> Column:
    return col("event_type") == EVENT_TYPES["error"]


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null device ID and timestamp."""
    return events.filter(all_not_null(["device_id", "event_timestamp"]))


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Return the event count and latest timestamp for each event type, including null."""
    return events.groupBy("event_type").agg(
        count("*").alias("events"), F.max("event_timestamp").alias("latest_event")
    )


def fleet_health(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Return total and inactive device counts and error rate per department and device type."""
    devices_df = inventory.filter(all_not_null(["device_id"]))
    event_counts_df = events.groupBy("device_id").agg(
        count("*").alias("sent"), count_if(is_error_event()).alias("failed")
    )
    return (
        devices_df.select("device_id", "department", "device_type")
        .distinct()
        .join(event_counts_df, "device_id", "left")
        .groupBy("department", "device_type")
        .agg(
            count("*").alias("devices"),
            count_if(col("sent").isNull()).alias("silent_devices"),
            zeroifnull(F.sum("sent")).alias("events"),
            zeroifnull(F.sum("failed")).alias("errors"),
            (F.sum("failed") / F.sum("sent")).alias("error_rate"),
        )
    )


def maintenance_delays(events: DataFrame) -> DataFrame:
    """Return the delay until the next maintenance event for each device and error timestamp."""
    is_maintenance = col("event_type") == EVENT_TYPES["maintenance"]
    timeline_df = (
        filter_valid_events(events)
        .filter(is_error_event() | is_maintenance)
        .groupBy("device_id", col("event_timestamp").alias("error_at"))
        .agg(
            count_if(is_error_event()).alias("errors"),
            bool_or(is_maintenance).alias("maintained"),
        )
    )
    # The difference between two TIMESTAMP_NTZ values is unaffected by daylight saving changes.
    wait_seconds = (col("maintained_at") - col("error_at")).cast("bigint")
    return (
        add_next_marked_time(
            timeline_df, "device_id", "error_at", "maintained", "maintained_at"
        )
        .filter(col("errors") > 0)
        .select(
            "device_id",
            "error_at",
            "errors",
            "maintained_at",
            wait_seconds.alias("wait_seconds"),
        )
    )


def estimate_active_devices(events: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct device counts for each day with events.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches_df = (
        filter_valid_events(events)
        .groupBy(col("event_timestamp").cast("date").alias("day"))
        .agg(
            count("*").alias("sent"),
            hll_sketch_agg(xxhash64("device_id"), HLL_PRECISION).alias("sketch"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("sent"))).alias("events"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("devices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_7d"),
        )
        .filter(col("events").isNotNull())
    )


def find_noisy_devices(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find devices that account for at least ``min_share`` of the events of a known type.

    A frequent-items sketch per type avoids shuffling all device IDs. Its error is under a quarter
    of ``min_share``, so a threshold of ``0.75 * min_share`` includes every qualifying device and
    excludes any device below half of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    frequent_devices = expr(f"approx_top_k(device_id, {top_k}, {max_items_tracked})")
    return (
        events.filter(
            all_not_null(["device_id"]) & col("event_type").isin(*EVENT_TYPES.values())
        )
        .groupBy("event_type")
        .agg(frequent_devices.alias("frequent"), count("*").alias("type_events"))
        .select(
            "event_type",
            inline("frequent").alias("device_id", "estimated_events"),
            "type_events",
        )
        .filter(col("estimated_events") >= 0.75 * min_share * col("type_events"))
    )
