"""Declarative definitions of the ten warehouse entities.

Loads, backfills, syncs and audits are written against :class:`Entity`, so a new table needs only a
definition here and no table-specific job code.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, localtimestamp

from tillhouse.functions import cleaning
from tillhouse.functions.convert import fits_long, parse_date, round_to_long
from tillhouse.functions.ordering import highest, latest, lowest, build_sort_key
from tillhouse.functions.rows import all_of, all_not_null
from tillhouse.schema import Columns


@dataclass(frozen=True, eq=False)
class Entity:
    """Schemas, cleaning rules and sync settings for one record type.

    Column expressions need an active SparkSession, so rules are callables that build them lazily.

    Attributes:
        name: Entity name used in the change feed and the landing zone.
        department: Catalog schema that contains the entity's tables.
        raw_columns: Schema of the upstream source data.
        stored_types: Column type overrides for the stored raw table.
        cleaned_columns: Schema of the final table, if it differs from the raw schema.
        repairs: Expressions that derive final columns from a raw row; other columns pass through.
        defaults: Default values for final columns that are missing or null in a raw row.
        required: Raw columns that must have a value, or the row is rejected.
        change_rule: Filter for change records that overrides the ``required`` check.
        key: Final columns that identify a row across versions. Not necessarily unique.
        partition_date: Required date column to partition the tables by, instead of the ID.
        staging_table: Table of duplicate counts. If set, identical raw rows are deduplicated.
        merge_preference: Ranks inserts that share a key. If set, changes are merged by key.
        refresh_minutes: Refresh interval of the final table.
    """

    name: str
    department: str
    raw_table: str
    final_table: str
    raw_columns: Columns
    stored_types: Columns = field(default_factory=dict)
    cleaned_columns: Columns | None = None
    repairs: Callable[[], dict[str, Column]] = dict
    defaults: Callable[[], dict[str, Column]] = dict
    required: tuple[str, ...] = ()
    change_rule: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()
    partition_date: str | None = None
    staging_table: str | None = None
    merge_preference: Callable[[], Column] | None = None
    refresh_minutes: int = 1

    @property
    def stored_raw_columns(self) -> Columns:
        return {**self.raw_columns, **self.stored_types}

    @property
    def final_columns(self) -> Columns:
        return self.cleaned_columns or self.raw_columns

    @property
    def id_column(self) -> str:
        return next(iter(self.raw_columns))

    @property
    def collapses_copies(self) -> bool:
        return self.staging_table is not None

    def has_value(self, col_name: str) -> Column:
        """Check that a required column is non-null and, for doubles, fits in a bigint."""
        is_not_null = col(col_name).isNotNull()
        return (
            is_not_null & fits_long(col(col_name))
            if self.raw_columns[col_name] == "double"
            else is_not_null
        )

    def is_complete(self) -> Column:
        """Check that a raw row has a valid value in every required column."""
        double_cols = [
            name for name in self.required if self.raw_columns[name] == "double"
        ]
        return all_of([all_not_null(self.required), *map(self.has_value, double_cols)])

    def accepts_change(self) -> Column:
        """Return the predicate that selects which change records a sync applies."""
        return self.change_rule() if self.change_rule else self.is_complete()

    def cleaned(self) -> list[Column | str]:
        """Return the select list that derives the final columns from a raw row."""
        cleaning_exprs = self.repairs()
        return [
            cleaning_exprs[name].alias(name) if name in cleaning_exprs else name
            for name in self.final_columns
        ]

    def final_rows(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw rows into final table rows.

        Deduplication runs before cleaning, so rows that only become identical afterwards are kept.
        """
        default_exprs = [
            (coalesce(name, default) if name in raw_df.columns else default).alias(name)
            for name, default in self.defaults().items()
        ]
        valid_df = raw_df.select(*self.raw_columns, *default_exprs).filter(
            self.is_complete()
        )
        return (valid_df.distinct() if self.collapses_copies else valid_df).select(
            self.cleaned()
        )


_SALE_COLUMNS = {
    "sales_id": "string",
    "store_id": "string",
    "product": "string",
    "quantity_sold": "bigint",
    "sale_price": "double",
    "total_sale": "double",
    "payment_method": "string",
    "sale_date": "date",
}
SALE = Entity(
    name="sale",
    department="sales_marketing",
    raw_table="store_sales_raw",
    staging_table="store_sales_staging",
    final_table="store_sales_final",
    raw_columns=_SALE_COLUMNS,
    cleaned_columns=_SALE_COLUMNS | {"sale_price": "bigint", "total_sale": "bigint"},
    repairs=lambda: {
        "sale_price": round_to_long(col("sale_price")),
        "total_sale": round_to_long(col("total_sale")),
    },
    required=tuple(_SALE_COLUMNS),
    key=("sales_id",),
    partition_date="sale_date",
)

_STORE_COLUMNS = {
    "store_id": "string",
    "city": "string",
    "contact_info": "string",
    "region": "string",
    "store_manager": "string",
    "store_name": "string",
}
STORE = Entity(
    name="store",
    department="sales_marketing",
    raw_table="store_locations_raw",
    staging_table="store_locations_staging",
    final_table="store_locations_final",
    raw_columns=_STORE_COLUMNS,
    cleaned_columns={
        "store_id": "string",
        "city": "string",
        "contact_info": "string",
        "extension": "string",
        "region": "string",
        "store_manager": "string",
        "store_name": "string",
    },
    repairs=lambda: {
        "contact_info": cleaning.phone_number(col("contact_info")),
        "extension": cleaning.phone_extension(col("contact_info")),
    },
    required=tuple(_STORE_COLUMNS),
    key=("store_id",),
)

_CAMPAIGN_COLUMNS = {
    "campaign_id": "string",
    "campaign_name": "string",
    "start_date": "date",
    "end_date": "date",
    "budget": "bigint",
    "status": "string",
    "store_id": "string",
}
CAMPAIGN = Entity(
    name="campaign",
    department="sales_marketing",
    raw_table="marketing_campaign_raw",
    staging_table="marketing_campaign_staging",
    final_table="marketing_campaign_final",
    raw_columns=_CAMPAIGN_COLUMNS,
    required=tuple(_CAMPAIGN_COLUMNS),
    key=("campaign_id",),
)

REVENUE = Entity(
    name="revenue",
    department="finance",
    raw_table="revenue_raw",
    final_table="revenue_final",
    raw_columns={
        "revenue_id": "string",
        "store_id": "string",
        "revenue_amount": "string",
        "revenue_date": "date",
        "region": "string",
    },
    cleaned_columns={
        "revenue_id": "string",
        "store_id": "string",
        "revenue_amount": "double",
        "revenue_date": "date",
        "region": "string",
    },
    repairs=lambda: {"revenue_amount": cleaning.booked_amount(col("revenue_amount"))},
    key=("revenue_id",),
    merge_preference=lambda: build_sort_key(
        latest("revenue_date"),
        highest("revenue_amount"),
        lowest("store_id"),
        lowest("region"),
    ),
    refresh_minutes=5,
)

EXPENSE = Entity(
    name="expense",
    department="finance",
    raw_table="finance_expenses_raw",
    final_table="finance_expenses_final",
    raw_columns={
        "expense_id": "string",
        "employee_id": "string",
        "category": "string",
        "amount": "bigint",
        "dates": "date",
        "comments": "string",
    },
    cleaned_columns={
        "expense_id": "string",
        "employee_id": "string",
        "expense_type": "string",
        "amount": "bigint",
        "expense_date": "date",
        "expense_description": "string",
    },
    repairs=lambda: {
        "expense_type": col("category"),
        "amount": cleaning.cap_amount(col("amount"), cleaning.EXPENSE_CAP),
        "expense_date": col("dates"),
        "expense_description": col("comments"),
    },
    required=("expense_id", "amount", "dates", "comments"),
    # Date and description are optional for new expense claims but required for historical ones.
    change_rule=lambda: all_not_null(["expense_id", "amount"]),
    key=("expense_id",),
    merge_preference=lambda: build_sort_key(
        latest("expense_date"),
        highest("amount"),
        lowest("employee_id"),
        lowest("expense_type"),
        lowest("expense_description"),
    ),
    refresh_minutes=5,
)

_EMPLOYEE_COLUMNS = {
    "employee_id": "string",
    "first_name": "string",
    "last_name": "string",
    "dob": "date",
    "email": "string",
    "phone": "string",
    "hire_date": "date",
    "department": "string",
}
EMPLOYEE = Entity(
    name="employee",
    department="hr",
    raw_table="employee_data_raw",
    staging_table="employee_data_staging",
    final_table="employee_data_final",
    raw_columns=_EMPLOYEE_COLUMNS | {"salary": "double"},
    stored_types={"salary": "bigint"},
    cleaned_columns={
        "employee_id": "string",
        "first_name": "string",
        "last_name": "string",
        "dob": "date",
        "email": "string",
        "phone": "string",
        "phone_extension": "string",
        "hire_date": "date",
        "department": "string",
    },
    repairs=lambda: {
        "phone": cleaning.phone_number(col("phone")),
        "phone_extension": cleaning.phone_extension(col("phone")),
    },
    required=tuple(_EMPLOYEE_COLUMNS),
    key=("employee_id",),
)

_ATTENDANCE_COLUMNS = {
    "employee_id": "string",
    "date_atten": "date",
    "shift_time": "string",
    "status": "string",
}
ATTENDANCE = Entity(
    name="attendance",
    department="hr",
    raw_table="employee_attendance_raw",
    staging_table="employee_attendance_staging",
    final_table="employee_attendance_final",
    raw_columns=_ATTENDANCE_COLUMNS,
    required=tuple(_ATTENDANCE_COLUMNS),
    key=("employee_id", "date_atten"),
    partition_date="date_atten",
)


def _review_change_rule() -> Column:
    """Require a comment and a valid date, except on deletes, so backfilled rows stay deletable."""
    has_comment_and_date = (
        all_not_null(["review_comments"])
        & parse_date(col("evaluation_date")).isNotNull()
    )
    return REVIEW.is_complete() & (
        has_comment_and_date | (col("change_action") == "DELETE")
    )


REVIEW = Entity(
    name="review",
    department="hr",
    raw_table="employee_performance_raw",
    staging_table="employee_performance_staging",
    final_table="employee_performance_final",
    raw_columns={
        "employee_id": "string",
        "evaluation_date": "string",
        "performance_score": "bigint",
        "review_comments": "string",
    },
    cleaned_columns={
        "employee_id": "string",
        "evaluation_date": "date",
        "performance_score": "bigint",
        "review_comments": "string",
    },
    repairs=lambda: {
        "evaluation_date": parse_date(col("evaluation_date")),
        "performance_score": cleaning.repaired_score(col("performance_score")),
        "review_comments": cleaning.comment_or_default(col("review_comments")),
    },
    required=("employee_id", "evaluation_date", "performance_score"),
    change_rule=_review_change_rule,
    key=("employee_id", "performance_score"),
)

DEVICE = Entity(
    name="device",
    department="it",
    raw_table="it_infrastructure_raw",
    final_table="it_infrastructure_final",
    raw_columns={
        "device_id": "string",
        "department": "string",
        "device_type": "string",
        "operating_system": "string",
        "device_status": "string",
        "purchase_date": "date",
        "last_service_date": "date",
        "location": "string",
    },
)

_EVENT_COLUMNS = {
    "event_id": "bigint",
    "device_id": "string",
    "event_details": "string",
    "event_timestamp": "timestamp_ntz",
    "event_type": "string",
}
DEVICE_EVENT = Entity(
    name="device_event",
    department="it",
    raw_table="it_live_raw",
    final_table="it_live_table_processed",
    raw_columns=_EVENT_COLUMNS,
    cleaned_columns=_EVENT_COLUMNS | {"ingestion_time": "timestamp_ntz"},
    defaults=lambda: {"ingestion_time": localtimestamp()},
    refresh_minutes=5,
)

CHANGING_ENTITIES = (
    SALE,
    STORE,
    CAMPAIGN,
    REVENUE,
    EXPENSE,
    EMPLOYEE,
    ATTENDANCE,
    REVIEW,
)
ENTITIES = (*CHANGING_ENTITIES, DEVICE, DEVICE_EVENT)
