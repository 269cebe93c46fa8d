"""Tests that sequential IDs and timestamps compress well in stored tables."""

from datetime import datetime, timedelta
from pathlib import Path

from tests.support.compare import assert_same_rows
from tillhouse.entities import DEVICE_EVENT
from tillhouse.sources.inputs import Inputs
from tillhouse.warehouse.build import rebuild_final


def test_sequential_events_compress_to_under_two_bytes_per_row(
    spark, folder, warehouse
):
    # Synthetic event data.
    start = datetime(2024, 1, 1)
    step = timedelta(seconds=7)
    events = [
        (n, "D1", f"login #{n:06d}", start + n * step, "Login") for n in range(30_000)
    ]
    folder.add_raw(DEVICE_EVENT, events)
    rebuild_final(warehouse, Inputs(spark, folder.path), DEVICE_EVENT)
    for table in (warehouse.raw(DEVICE_EVENT), warehouse.final(DEVICE_EVENT)):
        assert_same_rows(table.read().select(*DEVICE_EVENT.raw_columns), events)
        files = Path(table.path.removeprefix("file:")).rglob("*.parquet")
        assert 0 < sum(file.stat().st_size for file in files) < 2 * len(events)
