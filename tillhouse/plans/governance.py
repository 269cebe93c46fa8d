"""Role-based masking, SQL views and subsidiary exports over the final tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CAMPAIGN, EMPLOYEE, STORE, Entity
from tillhouse.governance import catalog, masks, views
from tillhouse.governance.shares import SUBSIDIARY_A, SUBSIDIARY_B, ShareExport, Share
from tillhouse.session import concurrently, new_work_path
from tillhouse.sources.inputs import Inputs
from tillhouse.warehouse.layout import Warehouse

AUDITED_ROLES = (
    masks.HR_ROLE,
    masks.SALES_MARKETING_ROLE,
    masks.IT_ROLE,
    masks.COMPANY_ADMIN,
    masks.ACCOUNT_ADMIN,
    None,
)


def mask_employees_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return employees once per role, masking email and phone except for HR and administrators."""
    return _mask_for_audited_roles(spark, folder, EMPLOYEE)


def mask_campaigns_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaigns once per role, masking budgets except for sales and administrators."""
    return _mask_for_audited_roles(spark, folder, CAMPAIGN)


def mask_stores_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return stores once per role, masking phone numbers except for HR and administrators."""
    return _mask_for_audited_roles(spark, folder, STORE)


def view_sales_with_store(
    spark: SparkSession, folder: str, role: str = masks.COMPANY_ADMIN
) -> DataFrame:
    """Publish and read the view of all sales joined with store details."""
    return _read_published_view(spark, folder, views.SALES_WITH_STORE, role)


def view_store_performance(
    spark: SparkSession, folder: str, role: str = masks.COMPANY_ADMIN
) -> DataFrame:
    """Publish and read the legacy store totals, where join fan-out inflates revenue and sales."""
    return _read_published_view(spark, folder, views.STORE_PERFORMANCE, role)


def view_store_performance_corrected(
    spark: SparkSession, folder: str, role: str = masks.COMPANY_ADMIN
) -> DataFrame:
    """Publish and read the corrected store totals, which count each revenue entry and sale once."""
    return _read_published_view(spark, folder, views.STORE_PERFORMANCE_CORRECTED, role)


def share_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sales view for subsidiary A, with phone numbers masked."""
    return _run_export(spark, folder, SUBSIDIARY_A)


def share_store_performance_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store performance view for subsidiary B, with phone numbers masked."""
    return _run_export(spark, folder, SUBSIDIARY_B)


def _mask_for_audited_roles(
    spark: SparkSession, folder: str, entity: Entity
) -> DataFrame:
    return masks.mask_for_each_role(
        entity, Inputs(spark, folder).final(entity), AUDITED_ROLES
    )


def _read_published_view(
    spark: SparkSession, folder: str, view: views.View, role: str
) -> DataFrame:
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    concurrently(
        spark,
        [partial(warehouse.final(e).replace, inputs.final(e)) for e in view.sources],
    )
    catalog.publish_views(warehouse, [view], {spark.sparkContext.sparkUser(): role})
    # Read this warehouse directly: the view name may point to another by the time an action runs.
    ordered_view = replace(view, query=f"{view.query} {view.delivery_order}")
    return ordered_view.over(partial(warehouse.read, role=role))


def _run_export(spark: SparkSession, folder: str, share: Share) -> DataFrame:
    export = ShareExport(spark, share, new_work_path(spark, "exports"))
    export.write(Inputs(spark, folder).final)
    return export.read()
