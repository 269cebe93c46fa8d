"""Keep a consumer's export in sync with its source tables."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import SALE, STORE, Entity
from tillhouse.governance import views
from tillhouse.governance.shares import ShareExport, SourceState
from tillhouse.operators.bags import union_all
from tillhouse.session import concurrently
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.summaries import STORE_REVENUE, STORE_SALES
from tillhouse.streaming.sync import seed_if_new, sync
from tillhouse.warehouse.finals import open_final_table
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import PARTITION_COLUMN


def start_export_sync(
    warehouse: Warehouse, inputs: Inputs, export: ShareExport, once: bool = False
) -> list[StreamingQuery]:
    """Write an initial export, then sync its source tables and re-export whenever one changes."""
    entities = export.view.sources
    concurrently(
        warehouse.spark, [partial(seed_if_new, warehouse, inputs, e) for e in entities]
    )
    refresh_export(warehouse, export)
    # A one-time sync needs only one more export, after all source tables have caught up.
    after_run = None if once else lambda entity: refresh_export(warehouse, export)
    queries = sync(warehouse, inputs, entities, once, after_run=after_run)
    refresh_export(warehouse, export)
    return queries


def refresh_export(warehouse: Warehouse, export: ShareExport) -> None:
    """Refresh the export, unless this instance has already exported the current source state."""
    tables = [warehouse.final(entity) for entity in export.view.sources]
    with ExitStack() as locks:
        for table in sorted(tables, key=lambda table: table.path):
            locks.enter_context(table.lock)
        state = {table.path: table.position() for table in tables}
        if missing := [path for path, position in state.items() if not position]:
            raise ValueError(
                f"{', '.join(missing)} must be written before it can be exported"
            )
        if state == (exported_state := export.source_state()):
            return
        if export.view is views.SALES_WITH_STORE:
            unchanged = _unchanged_periods(warehouse, exported_state, state)
            export.write_masked(
                _sales_excluding_periods(warehouse, unchanged), state, unchanged
            )
        elif export.view is views.STORE_PERFORMANCE:
            export.write_masked(_performance_from_sums(warehouse), state)
        else:
            export.write_masked(export.view.over(warehouse.read), state)


def _unchanged_periods(
    warehouse: Warehouse, exported_state: SourceState, current_state: SourceState
) -> set[str]:
    """Return the periods whose exported sales are current. Any store change invalidates all."""
    sales_table = warehouse.final(SALE)
    if any(
        exported_state.get(path) != current_state[path]
        for path in current_state.keys() - {sales_table.path}
    ):
        return set()
    return sales_table.partitions().keys() - sales_table.partitions(
        after=exported_state[sales_table.path]
    )


def _sales_excluding_periods(warehouse: Warehouse, periods: set[str]) -> DataFrame:
    """Return the masked sales view excluding ``periods``, ready to write partitioned by period.

    Each group of periods is joined with the stores separately. This keeps few periods in each task
    even if the stores table is too large to broadcast, and avoids reshuffling the wider joined
    rows by period.
    """
    sales = open_final_table(warehouse, SALE)
    stores_df = warehouse.final(STORE).read()
    paths = [
        path
        for period, path in sales.table.partitions().items()
        if period not in periods
    ]

    def join_with_stores(path_group: list[str]) -> DataFrame:
        source_dfs = {SALE: sales.table.scan(path_group), STORE: stores_df}
        return views.SALES_WITH_STORE.rows(source_dfs.get, role=None)

    joined_df = union_all(map(join_with_stores, sales.table.in_groups(paths) or [[]]))
    return joined_df.withColumn(PARTITION_COLUMN, sales.partition())


def _performance_from_sums(warehouse: Warehouse) -> DataFrame:
    summaries = {summary.entity: summary for summary in (STORE_SALES, STORE_REVENUE)}

    def read_source(entity: Entity) -> DataFrame:
        if entity not in summaries:
            return warehouse.read(entity)
        summaries[entity].refresh(warehouse)
        return summaries[entity].totals(warehouse)

    return views.STORE_PERFORMANCE_FROM_SUMS.over(read_source)
