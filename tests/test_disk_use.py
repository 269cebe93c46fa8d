"""Test that syncs keep shuffle and write volume close to table size without changing results."""

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.shuffles import (
    MAX_SHUFFLE_BYTES_PER_SALE,
    measure_shuffle_bytes_per_sale,
)
from tillhouse.entities import EMPLOYEE, REVENUE, REVIEW, SALE
from tillhouse.functions.rows import fingerprint
from tillhouse.governance import catalog
from tillhouse.operators import bundles, counting
from tillhouse.plans import backfills, live, syncs
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.sync import run_log, sync
from tillhouse.warehouse.finals import backfill, open_final_table
from tillhouse.warehouse.loads import load_new_files
from tillhouse.warehouse.partitions import partition_expr
from tillhouse.warehouse.table import PARTITION_COLUMN, Table


@pytest.mark.parametrize("together", [None, "kind"])
@pytest.mark.parametrize("cell_bytes", [1, 20_000])
def test_bundled_sums_match_group_by(frame, monkeypatch, together, cell_bytes):
    monkeypatch.setattr(bundles, "CELL_BYTES", cell_bytes)
    amounts = [0.0, -0.0, float("nan"), -float("nan"), None, 1.5]
    rows = [
        (n, k, a, n % 3 - 1)
        for n in range(90)
        for k in ("é", "", None)
        for a in amounts
    ]
    schema = {"id": "bigint", "kind": "string", "amount": "double", "copies": "bigint"}
    df = frame(rows + [(None, "hot", 1.0, 1)] * 3000, schema).repartition(3)
    expected = df.groupBy("id", "kind", "amount").sum("copies").collect()
    assert_same_rows(bundles.summed(df, ["copies"], together), expected)


@pytest.mark.parametrize(
    "entity", [SALE, REVIEW, EMPLOYEE], ids=lambda entity: entity.name
)
def test_staged_record_hashes_match_raw_row_fingerprints(spark, odd, warehouse, entity):
    inputs = Inputs(spark, odd.path)
    staging = warehouse.staging(entity)
    sync(warehouse, inputs, [entity], once=True)
    row_images_df = inputs.raw(entity).union(
        inputs.changes(entity).select(*entity.raw_columns)
    )
    source_rows = set(
        row_images_df.select(
            *entity.cleaned(), fingerprint(entity.raw_columns)
        ).collect()
    )
    staged_rows = staging.read().collect()
    assert (
        staged_rows
        and {(*row[:-3], row.record_hash) for row in staged_rows} <= source_rows
    )
    assert (
        open_final_table(warehouse, entity)
        .seed_rows()
        .filter("record_hash IS NULL")
        .isEmpty()
    )
    assert not any("salary" in name for name in staging.columns)

    catalog.create_schemas(warehouse)
    catalog.publish_working_tables(warehouse, entity)
    assert_same_rows(
        spark.table(f"{entity.department}.{entity.staging_table}"), staged_rows
    )


def test_sync_supports_staging_table_without_raw_value_columns(spark, odd, warehouse):
    inputs = Inputs(spark, odd.path)
    entries_df = counting.seed_entries(SALE, inputs.raw(SALE)).drop(
        "raw_sale_price", "raw_total_sale"
    )
    staging = Table(spark, warehouse.staging(SALE).path, dict(entries_df.dtypes))
    staging.replace(
        entries_df.withColumn(PARTITION_COLUMN, partition_expr(SALE, 64)), "seed.64_0"
    )
    sync(warehouse, inputs, [SALE], once=True)
    assert_same_rows(
        warehouse.final(SALE).read(), odd.sql(get_standalone_sql("sync_sales"))
    )


def test_loaded_rows_and_changes_commit_in_single_write(
    spark, folder, warehouse, crash_in
):
    inputs = Inputs(spark, folder.path)
    final = open_final_table(warehouse, REVENUE)
    folder.add_raw(REVENUE, [(None, "A", "1", None, None)])
    backfill(warehouse, REVENUE, inputs.raw(REVENUE))
    folder.land({"revenue/2.csv": "header\n,A,2,,\n"})
    load_new_files(warehouse, REVENUE, inputs.files())
    folder.add_changes(REVENUE, [(1, "INSERT", False, (None, "A", "3", None, None))])
    for table in (final.table, run_log(warehouse, REVENUE)):
        with crash_in(table):
            sync(warehouse, inputs, [REVENUE], once=True)
    sync(warehouse, inputs, [REVENUE], once=True)
    assert sorted(row.revenue_amount for row in final.table.read().collect()) == [
        1,
        2,
        3,
    ]
    assert final.log.position() == final.table.position() == 2


def test_read_returns_all_rows_across_many_partitions(spark, warehouse):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 17
    table = warehouse.table("test", "wide", {"id": "bigint"})
    table.replace(
        spark.range(num_partitions).withColumn(
            PARTITION_COLUMN, col("id").cast("string")
        )
    )
    assert len(table.in_groups(table.partitions())) > 1
    assert_same_rows(table.read(), [(row_id,) for row_id in range(num_partitions)])


def test_end_to_end_pipeline_stays_within_shuffle_budget(spark, folder):
    query = syncs.files_and_changes_to_finals
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_streaming_sales_export_stays_within_shuffle_budget(spark, folder):
    query = live.keep_sales_share_current
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_all_departments_sync_stays_within_shuffle_budget(spark, folder):
    query = syncs.sync_all_departments
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_streaming_performance_export_stays_within_shuffle_budget(spark, folder):
    query = live.stream_performance_share
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_streaming_store_totals_stay_within_shuffle_budget(spark, folder):
    query = live.stream_store_totals
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_sales_sync_stays_within_shuffle_budget(spark, folder):
    query = syncs.sync_sales
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_warehouse_build_stays_within_shuffle_budget(spark, folder):
    query = backfills.build_warehouse
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_product_tile_refresh_stays_within_shuffle_budget(spark, folder):
    query = live.sales_files_to_dashboard
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )
