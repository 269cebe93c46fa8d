"""Tests that reading a published view by store does not shuffle or sort individual sales."""

from tests.support.shuffles import add_synthetic_sales
from tillhouse.governance.catalog import publish_views
from tillhouse.governance.views import SALES_WITH_STORE
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.sync import sync
from tillhouse.warehouse.layout import SHARED_SCHEMA


def test_sales_view_broadcasts_small_store_table_after_sync(
    spark, folder, warehouse, capsys
):
    add_synthetic_sales(folder)
    publish_views(warehouse, [SALES_WITH_STORE])
    sync(warehouse, Inputs(spark, folder.path), SALES_WITH_STORE.sources, once=True)
    spark.table(f"{SHARED_SCHEMA}.{SALES_WITH_STORE.name}").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
