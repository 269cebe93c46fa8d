"""Tests that table writes are atomic and that labeled writes are idempotent."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support.compare import assert_same_rows, get_executed_plan
from tillhouse.entities import REVENUE, SALE
from tillhouse.warehouse.derived import follow
from tillhouse.warehouse.partitions import choose_grain
from tillhouse.warehouse.table import Table

COLUMNS = {"id": "string", "amount": "bigint"}


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "table"), COLUMNS)


@pytest.fixture
def rows(frame):
    return lambda *records: frame(records, COLUMNS)


@pytest.fixture
def parted(rows):
    """Return a factory for DataFrames that use ``id`` as the partition value."""
    return lambda *records: rows(*records).withColumn("part", col("id"))


def list_batch_dirs(table: Table) -> list[str]:
    return sorted(
        path.name for path in Path(table.path.removeprefix("file:")).glob("batch=*")
    )


def test_new_table_is_empty_with_declared_schema(open_table):
    table = open_table()
    assert table.position() == 0
    assert table.read().dtypes == list(COLUMNS.items())
    assert table.read().isEmpty()


def test_rewrite_overwrites_only_specified_partitions(open_table, parted):
    table = open_table()
    table.replace(parted(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.rewrite(parted(("a", 5), ("d", 6)), ["a", "b", "d"])
    assert_same_rows(table.read(), [("a", 5), ("c", 4), ("d", 6)])
    assert_same_rows(table.read(["b", "c"]), [("c", 4)])
    assert "Join" not in get_executed_plan(table.read())


def test_labeled_write_is_idempotent_across_restarts(open_table, rows):
    for _ in range(2):
        open_table().append(rows(("a", 1)), "job.0")
    assert_same_rows(open_table().read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1)))
    failing_df = rows(("b", 2)).withColumn("id", raise_error(col("id")).cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df.repartition(2), "job.0")
    assert_same_rows(table.read(), [("a", 1)])

    table.replace(rows(("b", 2)), "job.0")
    assert_same_rows(table.read(), [("b", 2)])


def test_files_without_success_marker_are_ignored(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1)))
    uncommitted_writer = rows(("half", 0)).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(f"{table.path}/batch=000000002-2-append-job.0")
    table.append(rows(("b", 2)), "job.0")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_read_snapshot_is_unaffected_by_replace(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1)), "run.0")
    snapshot_df = table.read()
    table.replace(rows(("b", 2)), "run.1")
    assert_same_rows(snapshot_df, [("a", 1)])


def test_replayed_write_is_skipped_after_another_job_overwrites_partition(
    open_table, parted
):
    table = open_table()
    table.rewrite(parted(("a", 0)), ["a"], "stalled.0")
    for batch_id in range(1, 4):
        table.rewrite(parted(("a", batch_id)), ["a"], f"busy.{batch_id}")
    table.rewrite(parted(("a", 0)), ["a"], "stalled.0")
    assert_same_rows(table.read(), [("a", 3)])


def test_derived_table_recomputes_only_changed_partitions(
    warehouse, open_table, parted
):
    source = open_table()
    target = warehouse.table("test", "copy", COLUMNS)
    processed_ids = []

    def derive(df):
        processed_ids.append(sorted(row.id for row in df.collect()))
        return df.withColumn("part", col("id"))

    source.replace(parted(("a", 1), ("b", 2), ("c", 3)))
    follow(target, source, derive)
    source.rewrite(parted(("a", 4)), ["a"])
    source.rewrite(parted(("d", 5)), ["b", "d"])
    for _ in range(2):
        follow(target, source, derive)
    assert_same_rows(target.read(), [("a", 4), ("c", 3), ("d", 5)])
    source.replace(parted(("e", 6)))
    follow(target, source, derive)
    assert_same_rows(target.read(), [("e", 6)])
    assert processed_ids == [["a", "b", "c"], ["a", "d"], ["e"]]


def test_run_deletes_only_its_own_superseded_batch_dirs(open_table, rows):
    table = open_table()
    rows(("a", 0)).write.parquet(f"{table.path}/batch=000000001-replace-job.earlier")
    for batch_id in range(4):
        table.replace(rows(("a", batch_id)), f"job.{batch_id}")
    assert [name.rpartition("-")[2] for name in list_batch_dirs(table)] == [
        "job.earlier",
        "job.2",
        "job.3",
    ]
    assert table.unneeded_folders() == list_batch_dirs(table)[:1]


@pytest.mark.parametrize(
    ("rows", "grains"), [(0, [64, 4]), (10**8, [3, 100]), (10**12, [1, 4096])]
)
def test_partitions_get_finer_as_tables_grow(rows, grains):
    assert [choose_grain(entity, rows) for entity in (SALE, REVENUE)] == grains
