"""Aggregates maintained incrementally as rows are inserted, updated and deleted."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.analytics.dashboard import ATTENDANCE_STATUSES, build_indicator_columns
from tillhouse.entities import ATTENDANCE, REVENUE, SALE, Entity
from tillhouse.operators.bundles import grouped, summed
from tillhouse.schema import empty_dataframe
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.jobs import Refresh, StreamJob
from tillhouse.streaming.sync import sync_job
from tillhouse.warehouse.derived import follow, recompute_if_stale
from tillhouse.warehouse.finals import open_final_table
from tillhouse.warehouse.layout import SHARED_SCHEMA, Warehouse
from tillhouse.warehouse.partitions import rebalance_by_partition
from tillhouse.warehouse.table import PARTITION_COLUMN, Table


@dataclass(frozen=True)
class Summary:
    """Per-group aggregates within each partition of an entity's final table.

    A refresh recomputes only the changed partitions. All-time totals are then rolled up from these
    partial aggregates instead of from the final table.

    A larger table has both more stores and more partitions, so the group count approaches the row
    count. The measures are therefore shuffled in compressed bundles.

    Attributes:
        figures: Returns the per-row expression for each measure.
        greatest: The measures aggregated with max instead of sum.
        few_groups: Whether group cardinality is independent of the row count, which makes a plain
            ``groupBy`` cheaper.
    """

    name: str
    entity: Entity
    key: tuple[str, ...]
    figures: Callable[[], dict[str, Column]]
    greatest: tuple[str, ...] = ()
    few_groups: bool = False

    def table(self, warehouse: Warehouse) -> Table:
        measures_df = self._terms(
            empty_dataframe(warehouse.spark, self.entity.final_columns)
        )
        schema_df = grouped(measures_df, self._sums(), self.greatest)
        return warehouse.table(SHARED_SCHEMA, self.name, dict(schema_df.dtypes))

    def refresh(self, warehouse: Warehouse) -> None:
        final_table = open_final_table(warehouse, self.entity)

        def aggregate_by_partition(df: DataFrame) -> DataFrame:
            measures_df = self._terms(
                df, final_table.partition().alias(PARTITION_COLUMN)
            )
            if self.few_groups:
                return rebalance_by_partition(
                    grouped(measures_df, self._sums(), self.greatest)
                )
            return summed(
                measures_df, self._sums(), PARTITION_COLUMN, greatest=self.greatest
            )

        follow(self.table(warehouse), final_table.table, aggregate_by_partition)

    def totals(self, warehouse: Warehouse) -> DataFrame:
        """Return each group's aggregates across all partitions, as of the last refresh."""
        return summed(
            self.table(warehouse).read(), self._sums(), greatest=self.greatest
        )

    def job(
        self, warehouse: Warehouse, inputs: Inputs, *refreshes: Refresh
    ) -> StreamJob:
        """Build a job that syncs the entity and then refreshes the summary.

        It shares a checkpoint with the plain sync job, so either can resume where the other stopped.
        """
        return sync_job(
            warehouse,
            inputs,
            self.entity,
            [partial(self.refresh, warehouse), *refreshes],
        )

    def _sums(self) -> list[str]:
        return [name for name in self.figures() if name not in self.greatest]

    def _terms(self, df: DataFrame, *extra_keys: Column) -> DataFrame:
        measures = [expr.alias(name) for name, expr in self.figures().items()]
        return df.select(*self.key, *extra_keys, *measures)


DAILY_ATTENDANCE = Summary(
    name="daily_attendance",
    entity=ATTENDANCE,
    key=("date_atten",),
    figures=lambda: {"total": lit(1)}
    | build_indicator_columns("status", ATTENDANCE_STATUSES),
    few_groups=True,
)

PRODUCT_SALES = Summary(
    name="product_sales_by_period",
    entity=SALE,
    key=("store_id", "product"),
    figures=lambda: {"quantity_sold": col("quantity_sold")},
)

STORE_SALES = Summary(
    name="store_sales_by_period",
    entity=SALE,
    key=("store_id",),
    figures=lambda: {
        "row_count": lit(1),
        "quantity_sold": col("quantity_sold"),
        "total_sale": col("total_sale").cast("decimal(19,0)"),
        "last_sale_date": col("sale_date"),
    },
    greatest=("last_sale_date",),
)

STORE_REVENUE = Summary(
    name="store_revenue_by_bucket",
    entity=REVENUE,
    key=("store_id",),
    figures=lambda: {"row_count": lit(1), "revenue_amount": col("revenue_amount")},
)

_STORE_TOTALS_COLUMNS = {
    "store_id": "string",
    "sales_count": "bigint",
    "units_sold": "bigint",
    "total_sale": "bigint",
    "last_sale_date": "date",
}


def store_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(SHARED_SCHEMA, "store_totals", _STORE_TOTALS_COLUMNS)


def refresh_store_totals(warehouse: Warehouse) -> None:
    """Roll up the per-period aggregates to one row per store, if they have changed."""
    summary_table = STORE_SALES.table(warehouse)

    def compute_totals() -> DataFrame:
        column_mapping = {"row_count": "sales_count", "quantity_sold": "units_sold"}
        return STORE_SALES.totals(warehouse).withColumnsRenamed(column_mapping)

    recompute_if_stale(store_totals_table(warehouse), [summary_table], compute_totals)


def store_totals_job(warehouse: Warehouse, inputs: Inputs) -> StreamJob:
    return STORE_SALES.job(warehouse, inputs, partial(refresh_store_totals, warehouse))
