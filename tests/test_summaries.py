"""Tests that summaries stay exact and efficient with high-cardinality grouping keys."""

from datetime import date
from functools import partial

import pytest

from tests.support.folders import InputFolder
from tests.support.shuffles import (
    LARGE_STORE_COUNT,
    MAX_SHUFFLE_BYTES_PER_SALE,
    measure_shuffle_bytes_per_sale,
)
from tillhouse.entities import SALE
from tillhouse.operators import bundles
from tillhouse.plans import live
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.summaries import PRODUCT_SALES
from tillhouse.warehouse.finals import backfill
from tillhouse.warehouse.layout import Warehouse


@pytest.mark.parametrize("cell_bytes", [1, 2_000])
def test_bundled_aggregates_preserve_types_and_nulls(
    spark, frame, monkeypatch, cell_bytes
):
    monkeypatch.setattr(bundles, "CELL_BYTES", cell_bytes)
    records = [
        (f"ST{n % 7}", 2**55 + n, 2**62 + n, n / 4, date(2024, 1, n % 28 + 1))
        for n in range(200)
    ]
    records += [(store, None, None, None, None) for store in ("ST1", "idle", None)]
    sum_columns = {"units": "bigint", "total": "bigint", "amount": "double"}
    df = frame(records, {"store": "string", **sum_columns, "day": "date"}).repartition(
        3
    )
    df = df.withColumn("total", df.total.cast("decimal(19,0)"))
    query = "SELECT store, sum(units), sum(total), sum(amount), max(day) FROM {rows} GROUP BY store"
    expected_df = spark.sql(query, rows=df).toDF(*df.columns)
    actual_df = bundles.summed(df, list(sum_columns), greatest=["day"])
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_bundled_sum_raises_on_overflow(frame):
    df = frame([("ST1", 2**62)] * 3, {"store": "string", "units": "bigint"})
    with pytest.raises(Exception, match="out of bounds"):
        bundles.summed(df, ["units"]).collect()


def test_performance_export_stays_under_shuffle_limit_with_many_stores(spark, folder):
    query = live.stream_performance_share
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query, LARGE_STORE_COUNT)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_store_totals_stay_under_shuffle_limit_with_many_stores(spark, folder):
    query = live.stream_store_totals
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query, LARGE_STORE_COUNT)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_product_tile_stays_under_shuffle_limit_with_many_stores(spark, folder):
    query = live.sales_files_to_dashboard
    assert (
        measure_shuffle_bytes_per_sale(spark, folder, query, LARGE_STORE_COUNT)
        < MAX_SHUFFLE_BYTES_PER_SALE
    )


def test_product_summary_shuffles_less_than_backfill(spark, tmp_path):
    def run_backfill(spark, path, summarize=False):
        warehouse = Warehouse.scratch(spark)
        backfill(warehouse, SALE, Inputs(spark, path).raw(SALE))
        if summarize:
            PRODUCT_SALES.refresh(warehouse)
        return PRODUCT_SALES.table(warehouse).read()

    backfill_bytes, total_bytes = (
        measure_shuffle_bytes_per_sale(
            spark, InputFolder.create(tmp_path / name), query, LARGE_STORE_COUNT
        )
        for name, query in (
            ("alone", run_backfill),
            ("summed", partial(run_backfill, summarize=True)),
        )
    )
    assert total_bytes - backfill_bytes < backfill_bytes
