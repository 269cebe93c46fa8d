"""Test that sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from tillhouse.analytics import devices
from tillhouse.analytics.dashboard import EVENT_TYPES
from tillhouse.entities import DEVICE_EVENT
from tillhouse.plans import reports
from tillhouse.plans.sql import get_standalone_sql


def assert_noisy_devices(reported: list, exact_counts: Counter) -> None:
    totals = Counter()
    for (event_type, _), count in exact_counts.items():
        totals[event_type] += count
    for event_type, device, estimate, total in reported:
        assert total == totals[event_type]
        assert exact_counts[event_type, device] >= 0.001 * total
        assert abs(estimate - exact_counts[event_type, device]) <= 0.001 * total
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in reported}


def test_daily_and_weekly_active_device_estimates_are_within_tolerance(spark, data):
    devices_by_date = defaultdict(list)
    for _, device, _, event_time, _ in data.raw(DEVICE_EVENT):
        if device is not None and event_time is not None:
            devices_by_date[event_time.date()].append(device)
    estimates = reports.approx_daily_active_devices(spark, data.path).collect()
    assert sorted(row.event_date for row in estimates) == sorted(devices_by_date)
    for day, event_count, daily_estimate, weekly_estimate in estimates:
        weekly_devices = {
            device
            for lag in range(7)
            for device in devices_by_date[day - timedelta(lag)]
        }
        assert event_count == len(devices_by_date[day])
        assert daily_estimate == pytest.approx(
            len(set(devices_by_date[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_devices), rel=0.05, abs=2)


def test_active_device_estimates_when_cardinality_exceeds_sketch_size(spark):
    events_df = spark.range(600_000).selectExpr(
        "concat('D', id % 500000) AS device_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id / 200000)) AS event_timestamp",
    )
    estimates = (
        devices.estimate_active_devices(events_df).orderBy("event_date").collect()
    )
    assert [row.devices for row in estimates] == pytest.approx([200_000] * 3, rel=0.05)
    assert [row.devices_7d for row in estimates] == pytest.approx(
        [2e5, 4e5, 5e5], rel=0.05
    )


def test_noisy_device_estimates_are_within_tolerance(spark, data):
    exact_counts = Counter(
        (event_type, device)
        for _, device, _, _, event_type in data.raw(DEVICE_EVENT)
        if device is not None and event_type in EVENT_TYPES.values()
    )
    assert_noisy_devices(
        reports.approx_noisy_devices(spark, data.path).collect(), exact_counts
    )


@pytest.mark.parametrize("noisy", [0, 40])
def test_noisy_device_estimates_when_cardinality_exceeds_sketch_size(spark, noisy):
    bucket = col("id") % 500
    device = when(bucket < noisy, bucket).otherwise(col("id") + 500).cast("string")
    events_df = spark.range(400_000).withColumns(
        {"device_id": device, "event_type": lit("Login")}
    )
    exact_counts = Counter(
        ("Login", str(n % 500 if n % 500 < noisy else n + 500)) for n in range(400_000)
    )
    assert_noisy_devices(devices.find_noisy_devices(events_df).collect(), exact_counts)


def test_sale_quantiles_are_within_rank_error_bound(spark, larger_sample):
    sales_sql = get_standalone_sql("backfill_sales")
    amounts_by_store = dict(
        larger_sample.sql(
            f"SELECT store_id, list_sort(list(total_sale)) FROM ({sales_sql}) GROUP BY 1"
        )
    )
    estimates = reports.approx_sale_quantiles(spark, larger_sample.path).collect()
    assert len(estimates) == len(amounts_by_store)
    for store, count, *quantiles in estimates:
        assert count == len(amounts_by_store[store])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts_by_store[store]
            assert (
                bisect_left(amounts_by_store[store], value)
                <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(amounts_by_store[store], value)
                >= (probability - 0.005) * count - 1
            )
