"""Views shared across departments.

They are defined in SQL so that DataFrame callers and the catalog use the same definition.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.entities import REVENUE, SALE, STORE, Entity
from tillhouse.governance.masks import mask_for_role
from tillhouse.schema import Columns

FinalTableReader = Callable[[Entity], DataFrame]


@dataclass(frozen=True)
class View:
    """A named SQL template where ``{<entity name>}`` refers to that entity's masked final table."""

    name: str
    sources: tuple[Entity, ...]
    columns: Columns
    query: str
    delivery_order: str = ""

    def over(self, read_masked: FinalTableReader) -> DataFrame:
        """Evaluate the view over already masked final tables. The result is unordered."""
        source_dfs = {entity.name: read_masked(entity) for entity in self.sources}
        return source_dfs[self.sources[0].name].sparkSession.sql(
            self.query, **source_dfs
        )

    def rows(self, read_final: FinalTableReader, role: str | None) -> DataFrame:
        """Evaluate the view with its sources masked for ``role``. The result is unordered."""
        return self.over(lambda entity: mask_for_role(entity, read_final(entity), role))


_SALES_WITH_STORE_COLUMNS = {**SALE.final_columns, **STORE.final_columns}

SALES_WITH_STORE = View(
    name="sales_marketing_store_joined",
    sources=(SALE, STORE),
    columns=_SALES_WITH_STORE_COLUMNS,
    query=f"""
        SELECT {", ".join(_SALES_WITH_STORE_COLUMNS)}
        FROM {{sale}} LEFT JOIN {{store}} USING (store_id)""",
)

STORE_IDENTITY_COLUMNS = (
    "store_id",
    "city",
    "store_manager",
    "store_name",
    "contact_info",
    "extension",
)


def _build_performance_view(
    name: str, revenue_weight: str, sales_weight: str, rows: str = "count(*)"
) -> View:
    """Build a view of weighted revenue and sales totals per store.

    Revenue from unmatched stores is grouped into one row with null store columns. Each input is
    pre-aggregated by store before joining to avoid skew from hot keys.
    """
    store_cols = ", ".join(f"shop.{column}" for column in STORE_IDENTITY_COLUMNS)
    query = f"""
        WITH booked AS (
            SELECT store_id, {rows} AS entries, sum(revenue_amount) AS amount
            FROM {{revenue}} GROUP BY store_id
        ), sold AS (
            SELECT store_id, {rows} AS sales, sum(CAST(total_sale AS DECIMAL(28, 0))) AS amount
            FROM {{sale}} GROUP BY store_id
        ), shop AS (
            SELECT {store_cols}, count(*) AS listings FROM {{store}} AS shop GROUP BY ALL
        )
        SELECT {store_cols},
            sum(booked.amount * {revenue_weight}) AS total_revenue,
            CAST(sum(sold.amount * {sales_weight}) AS DECIMAL(38, 0)) AS total_sale
        FROM booked
        LEFT JOIN sold ON sold.store_id = booked.store_id
        LEFT JOIN shop ON shop.store_id = booked.store_id
        GROUP BY {store_cols}"""
    schema = dict.fromkeys(STORE_IDENTITY_COLUMNS, "string")
    schema |= {"total_revenue": "double", "total_sale": "decimal(38,0)"}
    return View(
        name, (REVENUE, STORE, SALE), schema, query, "ORDER BY store_id NULLS LAST"
    )


# The legacy metrics sum over a many-to-many join of each store's revenue and sales, so each total
# is multiplied by the other side's row count. The weights reproduce that without the join fan-out.
_build_legacy_view = partial(
    _build_performance_view,
    "store_performance_view",
    revenue_weight="coalesce(sold.sales, 1) * coalesce(shop.listings, 1)",
    sales_weight="booked.entries * coalesce(shop.listings, 1)",
)
STORE_PERFORMANCE = _build_legacy_view()

# The same result, computed from partial aggregates of revenue and sales with a ``row_count``.
STORE_PERFORMANCE_FROM_SUMS = _build_legacy_view(rows="sum(row_count)")

# Corrected totals that count each revenue entry and each sale once.
STORE_PERFORMANCE_CORRECTED = _build_performance_view(
    "store_performance_corrected", revenue_weight="1", sales_weight="1"
)

VIEWS = (SALES_WITH_STORE, STORE_PERFORMANCE, STORE_PERFORMANCE_CORRECTED)
