"""Test the CLI, from the initial warehouse build to dashboard tiles and exports."""

from itertools import count

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillhouse.cli import main
from tillhouse.entities import DEVICE_EVENT, EMPLOYEE, REVENUE, SALE, STORE
from tillhouse.governance.catalog import SCHEMAS, create_schemas
from tillhouse.governance.shares import SUBSIDIARY_B, ShareExport
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.streaming.devices import hourly_counts_table


@pytest.fixture
def result_of(spark, tmp_path):
    run_ids = count()

    def run_cli(*args: str):
        output_path = str(tmp_path / f"result-{next(run_ids)}")
        main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


def test_warehouse_workflow_end_to_end(
    spark, odd, folder, warehouse, tmp_path, result_of
):
    warehouse_args = ["--warehouse", warehouse.root]
    path_args = ["--inputs", odd.path, *warehouse_args]
    reference = by_hand.populate_raw_tables(odd, folder)
    main(["build", *path_args, "--grant", f"{spark.sparkContext.sparkUser()}=HR_ROLE"])

    date_args = ["--start", "2024-11-04", "--end", "2024-12-29"]
    for tile in (
        "product-units",
        "store-info",
        "store-totals",
        "attendance",
        "headcount",
    ):
        tile_df = result_of(
            "tile", tile, *warehouse_args, *date_args, "--role", "COMPANY_ADMIN"
        )
        assert_same_rows(
            tile_df, reference.sql(get_standalone_sql(f"tile_{tile.replace('-', '_')}"))
        )

    main(["export", "subsidiary_b", str(tmp_path / "exports"), *warehouse_args])
    export_df = ShareExport(spark, SUBSIDIARY_B, str(tmp_path / "exports")).read()
    assert_same_rows(
        export_df, reference.sql(get_standalone_sql("share_store_performance_export"))
    )

    assert result_of("lag", "employee", *path_args).first().backlog_rows == len(
        odd.changes(EMPLOYEE)
    )
    main(["sync", "employee", "device_event", "--once", *path_args])
    assert result_of("lag", "employee", *path_args).first().backlog_rows == 0
    assert_same_rows(
        spark.table("hr.employee_data_final"),
        odd.sql(get_standalone_sql("sync_employees")),
    )
    assert spark.table("it.it_live_table_processed").count() == len(
        reference.raw(DEVICE_EVENT)
    )


def test_sync_publishes_to_empty_catalog(spark, odd, warehouse):
    create_schemas(warehouse)
    spark.sql("DROP FUNCTION shared.current_role")
    for schema in SCHEMAS:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
    path_args = ["--inputs", odd.path, "--warehouse", warehouse.root]
    main(["sync", "review", "--once", "--publish", *path_args])
    published_df = spark.table("hr.employee_performance_final")
    assert_same_rows(published_df, odd.sql(get_standalone_sql("sync_reviews")))


def test_load_then_backfill_single_table(odd, folder, warehouse, capsys):
    path_args = ["--inputs", odd.path, "--warehouse", warehouse.root]
    main(["load", "store", *path_args])
    assert "store/cut_off.json" in capsys.readouterr().out
    main(["backfill", "store", *path_args])
    expected = by_hand.populate_raw_tables(odd, folder).sql(
        get_standalone_sql("backfill_stores")
    )
    assert_same_rows(warehouse.final(STORE).read(), expected)


def test_snapshot_cdc_propagates_to_export(spark, odd, sample, folder, warehouse):
    path_args = ["--inputs", folder.path, "--warehouse", warehouse.root]
    for entity in (SALE, REVENUE):
        folder.add_raw(entity, sample.raw(entity))
    folder.add_raw(STORE, odd.raw(STORE))
    old, new = (
        f"{inputs.path}/{STORE.raw_table}.parquet" for inputs in (folder, sample)
    )
    for batch_no, snapshots in enumerate([(old, new), (new, old), (old, new)]):
        main(
            [
                "capture",
                "store",
                *snapshots,
                "--batch-no",
                str(batch_no),
                "--inputs",
                folder.path,
            ]
        )
    change_ids = sorted(row["change_id"] for row in folder.rows("raw_changes"))
    assert change_ids == list(range(1, len(change_ids) + 1))

    export_dir = f"{folder.path}/exports"
    main(["share", "subsidiary_b", export_dir, "--once", *path_args])
    export_df = ShareExport(spark, SUBSIDIARY_B, export_dir).read()
    assert_same_rows(
        export_df, sample.sql(get_standalone_sql("share_store_performance_export"))
    )


def test_follow_runs_streaming_metric_by_name(odd, warehouse):
    main(
        [
            "follow",
            "hourly-events",
            "--once",
            "--inputs",
            odd.path,
            "--warehouse",
            warehouse.root,
        ]
    )
    expected = odd.sql(get_standalone_sql("stream_hourly_device_events"))
    assert_same_rows(hourly_counts_table(warehouse).read(), expected)


def test_predefined_query_runs_by_name(odd, result_of):
    headcount_df = result_of("query", "tile_headcount", "--inputs", odd.path)
    assert_same_rows(headcount_df, odd.sql(get_standalone_sql("tile_headcount")))


def test_load_rejects_entity_without_stage(capsys):
    with pytest.raises(SystemExit):
        main(["load", "employee", "--inputs", "in", "--warehouse", "out"])
    assert "choose from sale" in capsys.readouterr().err
