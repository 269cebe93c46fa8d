"""Tests that landed files parse as they do with Python's standard parsers and load exactly once."""

import json

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import EDGE_CASE_FILES
from tillhouse import entities
from tillhouse.entities import DEVICE, DEVICE_EVENT, SALE, STORE
from tillhouse.plans import loads
from tillhouse.sources.external import ExternalTable
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.arrivals import ingest_job
from tillhouse.warehouse.loads import failed_files, load_new_files, reload_all_files

LOADERS = {
    entities.SALE: loads.load_sales_csv,
    entities.CAMPAIGN: loads.load_campaigns_csv,
    entities.EXPENSE: loads.load_expenses_csv,
    entities.REVENUE: loads.load_revenue_csv,
    entities.DEVICE: loads.load_device_inventory,
    entities.STORE: loads.load_stores_json,
    entities.ATTENDANCE: loads.load_attendance_json,
    entities.REVIEW: loads.load_reviews_json,
    entities.DEVICE_EVENT: loads.ingest_device_events,
}


def make_store_json(store_id: str) -> str:
    return json.dumps({"store_id": store_id})


def collect_store_ids(df) -> list[str]:
    return sorted(row.store_id for row in df.collect())


@pytest.mark.parametrize("entity", LOADERS, ids=lambda entity: entity.name)
def test_load_returns_rows_from_accepted_files(spark, data, entity):
    expected = by_hand.load_rows(entity, data.files())
    if entity is DEVICE:
        expected += data.raw(DEVICE)
    loaded_df = LOADERS[entity](spark, data.path)
    assert loaded_df.dtypes == list(entity.raw_columns.items())
    assert_same_rows(loaded_df, expected)


def test_validation_reports_all_files_in_known_stages(spark, data):
    stage_files = [
        file for file in data.files() if file["stage_name"] in by_hand.ENTITY_BY_STAGE
    ]
    assert_same_rows(
        loads.validate_stage_files(spark, data.path),
        map(by_hand.file_report, stage_files),
    )


def test_list_bad_values_reports_type_conversion_failures(spark, data):
    expected = {
        (file["file_path"], record_no)
        for file in data.files()
        if (entity := by_hand.ENTITY_BY_STAGE.get(file["stage_name"]))
        for record_no, row in enumerate(
            by_hand.parse_typed_records(entity, file["body"]) or [], start=1
        )
        if row is None
    }
    bad_values = loads.list_bad_values(spark, data.path).collect()
    assert {(row.file_path, row.record_no) for row in bad_values} == expected
    for row in bad_values:
        data_type = by_hand.ENTITY_BY_STAGE[row.stage_name].raw_columns[row.column_name]
        with pytest.raises(ValueError):
            by_hand.converted(row.value, data_type)


def test_schema_is_inferred_per_file(spark, data):
    inferred_df = loads.infer_stage_schemas(spark, data.path)
    assert_same_rows(inferred_df, by_hand.infer_columns(data.files()))


def test_scanned_records_round_trip_to_source_json_objects(spark, data):
    expected = {
        (file["file_path"], record_no): (file["stage_name"], ",".join(sorted(obj)), obj)
        for file in data.files()
        if file["stage_name"] in by_hand.JSON_STAGES
        for record_no, obj in enumerate(
            by_hand.parse_json_objects(file["body"]) or [], start=1
        )
    }
    records = loads.scan_whole_records(spark, data.path).collect()
    assert len(records) == len(expected)
    assert {row[:2]: (*row[2:4], json.loads(row.record)) for row in records} == expected


def test_loads_string_over_twenty_million_characters(spark, folder):
    folder.land(
        {"store/long.json": json.dumps([{"city": "x" * 21_000_000}, {"city": "y"}])}
    )
    lengths_df = loads.load_stores_json(spark, folder.path).selectExpr("length(city)")
    assert_same_rows(lengths_df, [(21_000_000,), (1,)])


def test_preserves_numeric_literals_and_rejects_nonstandard_json(spark, folder):
    record = (
        f'{{"a":1e400,"b":{"7" * 42},"c":1{"0" * 20}.0,"d":["|1",-0.50,"2|"],"e":"3|"}}'
    )
    # These file bodies are intentionally malformed.
    malformed = [
        "{1:2}",
        '{"a":01}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1,}',
        '[{"a" 1},{}]',
        "{},{}",
        '["{}"]',
    ]
    folder.land(
        {f"store/{index}.json": body for index, body in enumerate([record, *malformed])}
    )
    assert_same_rows(
        loads.scan_whole_records(spark, folder.path).select("record"), [(record,)]
    )
    inferred_df = loads.infer_stage_schemas(spark, folder.path).select(
        "column_name", "inferred_type"
    )
    assert_same_rows(
        inferred_df, zip("abcde", ["string", "bigint", "double", "string", "string"])
    )


def test_rerun_loads_only_new_paths(spark, folder, warehouse):
    inputs = Inputs(spark, folder.path)
    folder.land({"store/1.json": make_store_json("A")})
    load_new_files(warehouse, STORE, inputs.files())
    assert collect_store_ids(load_new_files(warehouse, STORE, inputs.files())) == []

    folder.land(
        {
            "store/1_again.json": make_store_json("A"),
            "store/2.json": make_store_json("B"),
        }
    )
    assert collect_store_ids(load_new_files(warehouse, STORE, inputs.files())) == [
        "A",
        "B",
    ]
    assert collect_store_ids(warehouse.raw(STORE).read()) == ["A", "A", "B"]


def test_load_recovers_from_crash_before_raw_table_commit(
    spark, folder, warehouse, crash_in
):
    inputs = Inputs(spark, folder.path)
    folder.land({"store/1.json": make_store_json("A")})
    with crash_in(warehouse.raw(STORE)):
        load_new_files(warehouse, STORE, inputs.files())

    folder.land({"store/2.json": make_store_json("B")})
    ingest_job(warehouse, inputs, STORE).run_once()
    for _ in range(2):
        load_new_files(warehouse, STORE, inputs.files())
    assert collect_store_ids(warehouse.raw(STORE).read()) == ["A", "B"]
    assert warehouse.load_history(STORE).read().count() == 2


def test_failed_files_are_recorded_and_logged(spark, odd, warehouse, caplog):
    load_new_files(warehouse, SALE, Inputs(spark, odd.path).files())
    failed_paths = {row.file_path for row in failed_files(warehouse, SALE).collect()}
    assert failed_paths == {
        "sale/padded_number.csv",
        "sale/exponent.csv",
        "sale/huge.csv",
    }
    assert "3 sale files failed" in caplog.text


def test_reload_overwrites_raw_table(spark, folder, warehouse):
    folder.land({"store/1.json": make_store_json("A")})
    for _ in range(2):
        reload_all_files(warehouse, STORE, Inputs(spark, folder.path).files())
    assert collect_store_ids(warehouse.raw(STORE).read()) == ["A"]
    assert collect_store_ids(spark.table("store_external")) == ["A"]


@pytest.fixture
def loose_files(spark, tmp_path) -> Inputs:
    landing_dir = tmp_path / "landing zone"
    for path, body in EDGE_CASE_FILES.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(body.encode())
    return Inputs(spark, str(tmp_path), landing=str(landing_dir))


def test_landing_zone_files_match_bundled_files(loose_files):
    files_df = loose_files.files().select("file_path", "stage_name", "body")
    # Spark's file sources skip zero-byte files, which contain no records anyway.
    expected = [
        (path, path.split("/")[0], body)
        for path, body in EDGE_CASE_FILES.items()
        if body
    ]
    assert_same_rows(files_df, expected)


def test_external_table_refresh_discovers_new_files(loose_files, tmp_path):
    table = ExternalTable.over_stage(DEVICE_EVENT, loose_files.files())
    initial_count = table.refreshed().count()
    (tmp_path / "landing zone/device_event/new one.json").write_text('{"event_id": 9}')
    assert table.refreshed().count() == initial_count + 1


def test_ingestion_loads_new_files_after_restart(loose_files, warehouse, tmp_path):
    ingest_job(warehouse, loose_files, DEVICE_EVENT).run_once()
    (tmp_path / "landing zone/device_event/new one.json").write_text('{"event_id": 9}')
    for _ in range(2):
        ingest_job(warehouse, loose_files, DEVICE_EVENT).run_once()
    assert_same_rows(
        warehouse.raw(DEVICE_EVENT).read().select("event_id"), [(1,), (3,), (9,)]
    )
