"""Tests that shuffle volume stays low when the product tile has nearly one row per sale."""

from tests.support.compare import assert_same_rows
from tests.support.shuffles import (
    LARGE_STORE_COUNT,
    NUM_SALES,
    add_synthetic_sales,
    measure_shuffle_bytes,
)
from tillhouse.entities import SALE, STORE
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.arrivals import product_tile_table, refresh_product_tile
from tillhouse.streaming.summaries import PRODUCT_SALES
from tillhouse.warehouse.finals import backfill


def test_tile_stays_within_shuffle_budget_when_stores_exceed_broadcast_threshold(
    spark, folder, warehouse, settings
):
    add_synthetic_sales(folder, LARGE_STORE_COUNT)
    # These stores are synthetic. The first few duplicate store IDs that were already added.
    stores = [
        (f"ST{n}", "Port", "555-0101", "West", "Lee", f"No. {n}")
        for n in range(LARGE_STORE_COUNT)
    ]
    folder.add_raw(STORE, stores)
    for entity in (SALE, STORE):
        backfill(warehouse, entity, Inputs(spark, folder.path).raw(entity))
    PRODUCT_SALES.refresh(warehouse)
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh_product_tile(warehouse)
    )
    expected = folder.sql(get_standalone_sql("tile_product_units"))
    assert_same_rows(product_tile_table(warehouse).read(), expected)
    assert shuffle_bytes / NUM_SALES < 4
