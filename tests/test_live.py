"""Tests that incremental streaming results match a full batch recomputation."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.folders import InputFolder
from tillhouse.entities import ATTENDANCE, DEVICE_EVENT, REVENUE, SALE, STORE
from tillhouse.files import Folder
from tillhouse.governance.shares import SUBSIDIARY_A, SUBSIDIARY_B, ShareExport
from tillhouse.plans import live
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming import arrivals, devices, summaries
from tillhouse.streaming.exports import start_export_sync
from tillhouse.streaming.sync import sync


def sale(sales_id: str, store_id: str, day: int) -> tuple:
    return sales_id, store_id, "Pan", 2, 1.25, 2.5, "Cash", date(2025, 1, day)


OLD_SALE = (*sale("S1", "A", 1)[:-1], date(2020, 1, 1))


def expected_share(source: InputFolder, target: InputFolder) -> list[tuple]:
    """Return the batch export rows after applying all changes to the raw tables."""
    for entity in (SALE, STORE):
        target.add_raw(entity, by_hand.apply_raw_changes(entity, source))
    merged_rows = by_hand.merge_folder_changes(REVENUE, source)
    target.add_raw(REVENUE, [(*row[:2], repr(row[2]), *row[3:]) for row in merged_rows])
    return target.sql(get_standalone_sql("share_store_performance_export"))


def test_sales_files_update_product_tile(spark, data, folder):
    expected = by_hand.populate_raw_tables(data, folder).sql(
        get_standalone_sql("tile_product_units")
    )
    assert_same_rows(live.sales_files_to_dashboard(spark, data.path), expected)


def test_event_files_update_device_tile(spark, data, folder):
    expected = by_hand.populate_raw_tables(data, folder).sql(
        get_standalone_sql("tile_device_status")
    )
    assert_same_rows(live.device_files_to_dashboard(spark, data.path), expected)


def test_performance_export_reflects_sale_store_and_revenue_changes(
    spark, data, folder
):
    assert_same_rows(
        live.stream_performance_share(spark, data.path), expected_share(data, folder)
    )


def test_export_refreshes_on_schedule(
    spark, odd, folder, warehouse, tmp_path, scheduled
):
    export = ShareExport(spark, SUBSIDIARY_B, str(tmp_path / "exports"))
    scheduled(start_export_sync(warehouse, Inputs(spark, odd.path), export))
    assert_same_rows(export.read(), expected_share(odd, folder))


def test_sales_export_reflects_sale_and_store_changes(spark, odd, folder):
    for entity in (SALE, STORE):
        folder.add_raw(entity, by_hand.apply_raw_changes(entity, odd))
    expected = folder.sql(get_standalone_sql("share_sales_export"))
    assert_same_rows(live.keep_sales_share_current(spark, odd.path), expected)


@pytest.fixture
def sales_export(spark, folder, warehouse, tmp_path):
    """Return subsidiary A's export and a helper that syncs changes and reads the exported rows."""
    export = ShareExport(spark, SUBSIDIARY_A, str(tmp_path / "exports"))

    def sync_changes(entity=SALE, action="INSERT", *rows: tuple) -> list[tuple]:
        folder.add_changes(entity, [(1, action, False, row) for row in rows])
        start_export_sync(warehouse, Inputs(spark, folder.path), export, once=True)
        assert export.read().columns == list(export.view.columns)
        return sorted(export.read().select("sales_id", "city").collect())

    return export, sync_changes


def test_sales_export_rewrites_only_changed_periods(folder, sales_export):
    export, sync_changes = sales_export
    folder.add_raw(SALE, [OLD_SALE, sale("S2", "A", 1)])
    assert sync_changes() == [("S1", None), ("S2", None)]
    old_period_file, _ = sorted(export.read().inputFiles())

    assert sync_changes(SALE, "DELETE", sale("S2", "A", 1)) == [("S1", None)]
    assert sync_changes(SALE, "INSERT", sale("S3", "A", 2)) == [
        ("S1", None),
        ("S3", None),
    ]
    assert sorted(export.read().inputFiles())[:-1] == [old_period_file]
    assert sync_changes(STORE, "INSERT", ("A",) * 6) == [("S1", "A"), ("S3", "A")]
    assert sync_changes(SALE, "DELETE", OLD_SALE, sale("S3", "A", 2)) == []


def test_sales_export_recovers_from_crash_and_external_write(
    spark, folder, sales_export, monkeypatch
):
    export, sync_changes = sales_export
    folder.add_raw(SALE, [OLD_SALE])
    sync_changes()
    original_move = Folder.move

    def crash_before_publish(root: Folder, name: str, new_name: str) -> None:
        if new_name.startswith(SUBSIDIARY_A.consumer):
            raise RuntimeError("simulated crash")
        original_move(root, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(Folder, "move", crash_before_publish)
        sync_changes(SALE, "INSERT", sale("S2", "A", 1))
    assert sync_changes() == [("S1", None), ("S2", None)]

    export.read().write.parquet(export.path, mode="append")
    assert sync_changes() == [("S1", None), ("S2", None)]


def test_export_reflects_late_store_insert_and_delete(
    spark, folder, warehouse, tmp_path
):
    def sync_and_collect():
        export = ShareExport(spark, SUBSIDIARY_B, str(tmp_path / "exports"))
        start_export_sync(warehouse, Inputs(spark, folder.path), export, once=True)
        return export.read().select("store_id", "total_revenue", "total_sale").collect()

    folder.add_raw(SALE, [sale("S1", "A", 1)])
    folder.add_raw(REVENUE, [("R1", "A", "10", None, None)])
    folder.add_changes(STORE, [(1, "INSERT", False, ("A",) * 6)])
    assert sync_and_collect() == [("A", 10, 3)]
    folder.add_changes(
        SALE, [(2, "INSERT", False, (*sale("S2", "A", 1)[:-1], date(2020, 1, 1)))]
    )
    folder.add_changes(STORE, [(2, "DELETE", False, ("A",) * 6)])
    assert sync_and_collect() == [(None, 20, 6)]


def test_product_tile_handles_crashes_and_late_arriving_stores(
    spark, folder, warehouse, crash_in
):
    def run_job() -> None:
        arrivals.sales_arrivals_job(warehouse, Inputs(spark, folder.path)).run_once()

    tile = arrivals.product_tile_table(warehouse)
    sales_csv = "header\nS1,A,Pan,2,1,2,Cash,2025-01-01\n"
    folder.land({"sale/1.csv": sales_csv})
    arrivals.sales_arrivals_job(warehouse, Inputs(spark, folder.path))
    for table in (
        warehouse.raw(SALE),
        warehouse.staging(SALE),
        warehouse.final(SALE),
        tile,
    ):
        with crash_in(table):
            run_job()
    run_job()
    assert_same_rows(tile.read(), [("A", "Pan", 2)])

    store_versions = [
        dict.fromkeys(STORE.raw_columns, "A") | {"city": city} for city in ("x", "y")
    ]
    folder.land(
        {"sale/resent.csv": sales_csv, "store/1.json": json.dumps(store_versions)}
    )
    run_job()
    assert_same_rows(tile.read(), [("A", "Pan", 4)])
    assert warehouse.raw(SALE).read().count() == 2


def test_file_and_cdc_streams_write_same_table_concurrently(
    spark, odd, folder, warehouse, scheduled
):
    inputs = Inputs(spark, odd.path)
    ingest_query = arrivals.sales_arrivals_job(warehouse, inputs).start()
    scheduled([ingest_query, *sync(warehouse, inputs, [SALE])])

    by_hand.populate_raw_tables(odd, folder).add_changes(SALE, odd.changes(SALE))
    assert_same_rows(warehouse.read(SALE), folder.sql(get_standalone_sql("sync_sales")))


def test_device_tile_counts_events_exactly_once_across_crashes(
    spark, folder, warehouse, crash_in
):
    def run_job() -> None:
        arrivals.device_arrivals_job(warehouse, Inputs(spark, folder.path)).run_once()

    run_job()
    tile = arrivals.device_tile_table(warehouse)
    crash_points = (warehouse.raw(DEVICE_EVENT), warehouse.final(DEVICE_EVENT), tile)
    for index, table in enumerate(crash_points):
        folder.land(
            {f"device_event/{index}.json": '{"device_id": "D1", "event_type": "Error"}'}
        )
        with crash_in(table):
            run_job()
    run_job()
    assert_same_rows(tile.read(), [(3, 0, 3, 0, 0, 0)])


def test_store_totals_update_when_latest_sale_is_deleted(spark, folder, warehouse):
    def refresh_totals(*changes: tuple):
        folder.add_changes(SALE, [(1, action, False, row) for action, row in changes])
        summaries.store_totals_job(warehouse, Inputs(spark, folder.path)).run_once()
        return summaries.store_totals_table(warehouse).read()

    folder.add_raw(SALE, [sale("S1", "A", 1), sale("S2", "A", 9)])
    after_move_df = refresh_totals(
        ("DELETE", sale("S2", "A", 9)), ("INSERT", sale("S2", "B", 9))
    )
    assert_same_rows(
        after_move_df,
        [("A", 1, 2, 3, date(2025, 1, 1)), ("B", 1, 2, 3, date(2025, 1, 9))],
    )
    after_delete_df = refresh_totals(("DELETE", sale("S1", "A", 1)))
    assert_same_rows(after_delete_df, [("B", 1, 2, 3, date(2025, 1, 9))])


def test_summary_and_sync_jobs_can_be_interleaved(spark, odd, folder, warehouse):
    inputs = Inputs(spark, folder.path)
    changes = odd.changes(ATTENDANCE)
    folder.add_raw(ATTENDANCE, odd.raw(ATTENDANCE))
    for iteration in range(2):
        folder.add_changes(ATTENDANCE, changes[2 * iteration :: 4])
        summaries.DAILY_ATTENDANCE.job(warehouse, inputs).run_once()
        tile_df = summaries.DAILY_ATTENDANCE.table(warehouse).read()
        assert_same_rows(
            tile_df, folder.sql(get_standalone_sql("stream_attendance_tile"))
        )

        folder.add_changes(ATTENDANCE, changes[2 * iteration + 1 :: 4])
        sync(warehouse, inputs, [ATTENDANCE], once=True)
        assert_same_rows(
            warehouse.read(ATTENDANCE),
            folder.sql(get_standalone_sql("sync_attendance")),
        )


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (
            devices.hourly_counts_job,
            devices.hourly_counts_table,
            "stream_hourly_device_events",
        ),
        (
            devices.last_states_job,
            devices.last_states_table,
            "stream_device_last_state",
        ),
    ],
)
def test_state_survives_replays_and_late_events(
    spark, odd, folder, warehouse, job, table, name
):
    def crash() -> None:
        raise RuntimeError("simulated crash")

    events = odd.raw(DEVICE_EVENT)
    streaming_job = job(warehouse, Inputs(spark, folder.path))
    for batch_index in range(2):
        folder.add_raw(DEVICE_EVENT, events[batch_index::2])
        with pytest.raises(Exception, match="simulated crash"):
            replace(streaming_job, refreshes=[crash]).run_once()
        streaming_job.run_once()
    assert_same_rows(table(warehouse).read(), odd.sql(get_standalone_sql(name)))
