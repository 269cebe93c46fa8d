"""Tests that column masking is enforced on DataFrames, catalog views and exports."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tillhouse.entities import CAMPAIGN, EMPLOYEE, SALE, STORE
from tillhouse.governance import catalog
from tillhouse.governance.shares import SHARES, ShareExport
from tillhouse.governance.views import SALES_WITH_STORE
from tillhouse.plans import governance, tiles
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.sync import sync
from tillhouse.warehouse.finals import backfill
from tillhouse.warehouse.layout import Warehouse

DAY = date(2024, 1, 1)

# The employee and store are synthetic.
FINAL_ROWS = {
    EMPLOYEE: (
        "E1",
        "Ann",
        "Lee",
        DAY,
        "ann@example.com",
        "555-010-1234",
        "7",
        DAY,
        "HR",
    ),
    STORE: ("S1", "Town", "555-010-9876", None, "North", "Bo", "Shop"),
    CAMPAIGN: ("C1", "Spring", DAY, DAY, 60000, "Live", "S1"),
}
UNMASKED_CONTACTS = ("ann@example.com", "555-010-1234", "555-010-9876")
MASKED_CONTACTS = ("XXX@example.com", "XXX-XXX-1234", "XXX-XXX-9876")
EXPECTED_BY_ROLE = {
    "HR_ROLE": (*UNMASKED_CONTACTS, None),
    "SALES_MARKETING_ROLE": (*MASKED_CONTACTS, 60000),
    "COMPANY_ADMIN": (*UNMASKED_CONTACTS, 60000),
    "ACCOUNTADMIN": (*UNMASKED_CONTACTS, 60000),
    "FINANCE_ROLE": (*MASKED_CONTACTS, None),
    "hr_role": (*MASKED_CONTACTS, None),
    # A fake role name that attempts SQL injection.
    "x\\' IS NULL OR 'HR_ROLE": (*MASKED_CONTACTS, None),
    None: (*MASKED_CONTACTS, None),
}


def read_sensitive_values(read_entity) -> tuple:
    employee, store, campaign = (read_entity(entity).first() for entity in FINAL_ROWS)
    return employee.email, employee.phone, store.contact_info, campaign.budget


def test_role_based_masking_is_consistent_across_dataframes_and_sql(
    spark, frame, warehouse
):
    catalog.create_schemas(warehouse, roles={})
    for entity, row in FINAL_ROWS.items():
        warehouse.final(entity).replace(frame([row], entity.final_columns))
        catalog.publish_final(warehouse, entity)

    for role, expected in EXPECTED_BY_ROLE.items():
        user_roles = {spark.sparkContext.sparkUser(): role} if role else {}
        catalog.assign_roles(spark, {"someone else": "ACCOUNTADMIN"} | user_roles)
        assert read_sensitive_values(partial(warehouse.read, role=role)) == expected
        sql_values = read_sensitive_values(
            lambda e: spark.table(f"{e.department}.{e.final_table}")
        )
        assert sql_values == expected

    assert spark.sql(
        "SELECT * FROM hr.employee_data_final WHERE email LIKE 'ann%'"
    ).isEmpty()
    assert warehouse.final(EMPLOYEE).read().first().email == "ann@example.com"


def test_view_reflects_syncs_and_backfills_without_republishing(
    spark, odd, folder, warehouse
):
    inputs = Inputs(spark, folder.path)
    view_name = "sales_marketing.store_locations_final"
    catalog.publish_views(
        warehouse, [SALES_WITH_STORE], {spark.sparkContext.sparkUser(): "HR_ROLE"}
    )
    folder.add_raw(STORE, odd.raw(STORE))
    for batch_index in range(2):
        folder.add_changes(STORE, odd.changes(STORE)[batch_index::2])
        sync(Warehouse(spark, warehouse.root), inputs, [STORE], once=True)
        assert_same_rows(
            spark.table(view_name), folder.sql(get_standalone_sql("sync_stores"))
        )

    for entity in (SALE, STORE, STORE, STORE):
        backfill(warehouse, entity, Inputs(spark, odd.path).raw(entity))
    joined_df = spark.table(f"shared.{SALES_WITH_STORE.name}")
    assert_same_rows(joined_df, odd.sql(get_standalone_sql("view_sales_with_store")))
    backfill(warehouse, STORE, inputs.raw(STORE).limit(0))
    assert spark.table(view_name).isEmpty()


def test_republishing_view_does_not_affect_existing_dataframe(spark, odd, empty):
    original_df = governance.view_sales_with_store(spark, odd.path)
    assert governance.view_sales_with_store(spark, empty.path).isEmpty()
    assert_same_rows(original_df, odd.sql(get_standalone_sql("view_sales_with_store")))


def test_view_groups_by_masked_phone(spark, odd):
    masked_df = governance.view_store_performance(spark, odd.path, role="IT_ROLE")
    assert_same_rows(
        masked_df, odd.sql(get_standalone_sql("share_store_performance_export"))
    )


@pytest.mark.parametrize(
    "query",
    [
        governance.view_store_performance,
        governance.view_store_performance_corrected,
        tiles.tile_product_units,
    ],
)
def test_rows_are_sorted_by_store_id_ascending_with_nulls_last(spark, sample, query):
    store_ids = [row.store_id for row in query(spark, sample.path).collect()]
    assert store_ids == sorted(
        store_ids, key=lambda store_id: (store_id is None, store_id)
    )


@pytest.mark.parametrize("consumer", SHARES)
def test_export_contains_single_view_with_masked_phones(
    spark, sample, empty, tmp_path, consumer
):
    export = ShareExport(spark, SHARES[consumer], str(tmp_path))
    export.write(Inputs(spark, sample.path).final)
    assert [path.name for path in (tmp_path / consumer).iterdir()] == [export.view.name]
    tables = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    phones = {
        phone for table in tables for phone in table["contact_info"].to_pylist()
    } - {None}
    assert phones and all(
        phone.startswith("XXX-XXX-") and len(phone) <= 12 for phone in phones
    )

    ShareExport(spark, SHARES[consumer], str(tmp_path)).write(
        Inputs(spark, empty.path).final
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 0
    )


def test_previous_export_is_archived_only_after_successful_write(spark, odd, tmp_path):
    export = ShareExport(spark, SHARES["subsidiary_a"], str(tmp_path))
    read_final = Inputs(spark, odd.path).final
    spark.range(7).write.parquet(export.path)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        export.write(
            lambda entity: read_final(entity).filter("boolean(raise_error(store_id))")
        )
    assert export.read().count() == 7

    export.write(read_final)
    exported_df = spark.read.parquet(
        str(tmp_path / "subsidiary_a"), recursiveFileLookup=True
    )
    assert_same_rows(exported_df, odd.sql(get_standalone_sql("share_sales_export")))
    assert spark.read.parquet(f"{tmp_path}/_replaced/subsidiary_a/*").count() == 7
