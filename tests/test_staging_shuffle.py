"""Tests that staging table updates shuffle each value once, with minimal overhead for IDs."""

from datetime import date
from random import Random

from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_bytes
from tillhouse.entities import SALE
from tillhouse.operators import bundles
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.sync import sync
from tillhouse.warehouse.finals import backfill


def test_sync_shuffle_size_is_comparable_to_backfill(spark, folder, warehouse):
    # Synthetic sales data.
    prices = Random(1).sample(range(10**6), 30_000)
    sale_date = date(2024, 1, 1)
    sales = [
        (f"S{n:06d}", "ST1", "Pan", 3, price / 4, 3 * price / 4, "Cash", sale_date)
        for n, price in enumerate(prices)
    ]
    folder.add_raw(SALE, sales)
    folder.add_changes(SALE, [(1, "DELETE", False, sales[0])])
    inputs = Inputs(spark, folder.path)
    backfill_bytes = measure_shuffle_bytes(
        spark, lambda: backfill(warehouse, SALE, inputs.raw(SALE))
    )
    sync_bytes = measure_shuffle_bytes(
        spark, lambda: sync(warehouse, inputs, [SALE], once=True)
    )
    assert_same_rows(
        warehouse.final(SALE).read(), folder.sql(get_standalone_sql("sync_sales"))
    )
    assert sync_bytes < 1.2 * backfill_bytes


def test_bundling_unsorted_ids_shuffles_under_one_byte_per_id(spark):
    row_count = 30_000
    unsorted_id_expr = f"format_string('S%09d', id * 7919 % {row_count}) AS sales_id"
    df = spark.range(row_count, numPartitions=1).selectExpr(
        unsorted_id_expr, "1 AS copies"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: bundles.summed(df, ["copies"]).collect())
        < row_count
    )
