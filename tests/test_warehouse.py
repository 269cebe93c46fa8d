"""Tests for building, backfilling and auditing a warehouse."""

from datetime import datetime

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillhouse import entities
from tillhouse.entities import ATTENDANCE, DEVICE_EVENT, EMPLOYEE, ENTITIES, SALE
from tillhouse.operators import counting
from tillhouse.operators.joins import find_new_rows
from tillhouse.plans import backfills, changes
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming import arrivals
from tillhouse.streaming.sync import sync
from tillhouse.warehouse.build import build
from tillhouse.warehouse.finals import backfill
from tillhouse.warehouse.quarantine import quarantine_rejects, quarantine_table

BACKFILLS = {
    entities.SALE: "backfill_sales",
    entities.STORE: "backfill_stores",
    entities.CAMPAIGN: "backfill_campaigns",
    entities.REVENUE: "backfill_revenue",
    entities.EXPENSE: "backfill_expenses",
    entities.EMPLOYEE: "backfill_employees",
    entities.ATTENDANCE: "backfill_attendance",
    entities.REVIEW: "backfill_reviews",
}
PUBLISHED_TABLE_SQL = {
    (e.department, e.final_table): get_standalone_sql(name)
    for e, name in BACKFILLS.items()
} | {
    ("it", "it_infrastructure_final"): "FROM it_infrastructure_raw",
    ("it", "it_live_table_processed"): "FROM it_live_raw",
    ("shared", "sales_marketing_store_joined"): get_standalone_sql(
        "view_sales_with_store"
    ),
    ("shared", "store_performance_view"): get_standalone_sql("view_store_performance"),
}


def published_sizes(input_folder) -> list[tuple]:
    return [
        (*name, len(input_folder.sql(sql))) for name, sql in PUBLISHED_TABLE_SQL.items()
    ]


def test_build_publishes_rows_from_raw_tables_and_staged_files(spark, data, folder):
    expected = published_sizes(by_hand.populate_raw_tables(data, folder))
    assert_same_rows(backfills.build_warehouse(spark, data.path), expected)


def test_build_is_idempotent_and_streams_resume_from_it(spark, odd, folder, warehouse):
    inputs = Inputs(spark, odd.path)
    reference_folder = by_hand.populate_raw_tables(odd, folder)
    for _ in range(2):
        assert_same_rows(
            build(warehouse, inputs, roles={}), published_sizes(reference_folder)
        )
    assert spark.table("sales_marketing.store_sales_raw").count() == len(
        reference_folder.raw(SALE)
    )

    arrivals.device_arrivals_job(warehouse, inputs).run_once()
    tile_df = arrivals.device_tile_table(warehouse).read()
    assert_same_rows(
        tile_df, reference_folder.sql(get_standalone_sql("tile_device_status"))
    )
    sync(warehouse, inputs, [EMPLOYEE], once=True)
    assert_same_rows(
        warehouse.final(EMPLOYEE).read(), odd.sql(get_standalone_sql("sync_employees"))
    )


def test_staging_has_one_insert_with_unique_hash_per_final_row(spark, odd, warehouse):
    for _ in range(2):
        backfill(warehouse, EMPLOYEE, Inputs(spark, odd.path).raw(EMPLOYEE))
    staged_rows = warehouse.staging(EMPLOYEE).read().collect()
    assert {row.metadata_action for row in staged_rows} == {"INSERT"}
    assert len({row.record_hash for row in staged_rows}) == len(staged_rows)
    assert_same_rows(
        warehouse.final(EMPLOYEE).read(), [row[:-3] for row in staged_rows]
    )


def test_backfilled_events_share_one_ingestion_time(spark, sample):
    events = backfills.backfill_device_events(spark, sample.path).collect()
    assert_same_rows([row[:-1] for row in events], sample.raw(DEVICE_EVENT))
    (ingestion_time,) = {row.ingestion_time for row in events}
    assert ingestion_time is not None


def test_existing_ingestion_time_is_preserved(frame):
    existing_time = datetime(2020, 1, 1)
    events = [
        (1, None, None, None, None, ingestion_time)
        for ingestion_time in (existing_time, None)
    ]
    preserved_row, defaulted_row = DEVICE_EVENT.final_rows(
        frame(events, DEVICE_EVENT.final_columns)
    ).collect()
    assert preserved_row.ingestion_time == existing_time < defaulted_row.ingestion_time


def test_only_new_changes_are_staged(spark, data):
    existing_rows = {
        (*row, "INSERT") for row in data.raw(ATTENDANCE) if None not in row
    }
    change_rows = [
        (*row, action)
        for _, action, _, row in data.changes(ATTENDANCE)
        if None not in row
    ]
    staged_df = changes.stage_unseen_attendance(spark, data.path)
    rows = staged_df.collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [*existing_rows, *(r for r in change_rows if r not in existing_rows)],
    )
    row_hash_pairs = {(row[:4], row.record_hash) for row in rows}
    assert (
        len(row_hash_pairs)
        == len({row[:4] for row in rows})
        == len({row.record_hash for row in rows})
    )

    replayed_df = counting.change_entries(
        ATTENDANCE, Inputs(spark, data.path).changes(ATTENDANCE)
    )
    assert find_new_rows(
        replayed_df, staged_df, ["record_hash", "metadata_action"]
    ).isEmpty()


def test_quarantine_records_missing_columns_for_each_row(frame, warehouse):
    rejected_row = ("S1", None, "Pan", 1, float("nan"), 1.0, "Cash", None)
    quarantine_rejects(warehouse, SALE, frame([rejected_row] * 2, SALE.raw_columns))
    missing_columns_df = (
        quarantine_table(warehouse, SALE).read().select("missing_columns")
    )
    assert_same_rows(
        missing_columns_df, [(["store_id", "sale_price", "sale_date"],)] * 2
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaned_output_matches_declared_schema(spark, empty, entity):
    assert Inputs(spark, empty.path).final(entity).dtypes == list(
        entity.final_columns.items()
    )
