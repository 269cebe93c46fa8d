"""Reports on booked revenue and expense claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tillhouse.entities import EXPENSE
from tillhouse.functions.rows import all_not_null
from tillhouse.operators.bags import union_all
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.joins import look_up
from tillhouse.operators.merging import deduplicate_by_key


def store_revenue(revenue: DataFrame, store_id: str) -> DataFrame:
    """Return one store's revenue entries. The filter is pushed down to the Parquet scan."""
    return revenue.filter(col("store_id") == store_id)


def deduplicate_claims(raw_expenses: DataFrame) -> DataFrame:
    """Deduplicate claims by expense ID using merge precedence, with a candidate count per ID."""
    claims_df = raw_expenses.filter(EXPENSE.accepts_change()).select(EXPENSE.cleaned())
    return deduplicate_by_key(claims_df, EXPENSE.key, EXPENSE.merge_preference())


def revenue_against_sales(revenue: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare booked revenue with recorded sales for every store and month in either table."""
    revenue_amounts_df = revenue.select(
        "store_id", col("revenue_date").alias("day"), "revenue_amount"
    )
    sale_amounts_df = sales.select(
        "store_id", col("sale_date").alias("day"), "total_sale"
    )
    return (
        union_all([revenue_amounts_df, sale_amounts_df])
        .groupBy("store_id", trunc("day", "month").alias("month"))
        .agg(
            count("revenue_amount").alias("revenue_entries"),
            F.sum("revenue_amount").alias("total_revenue"),
            count("total_sale").alias("sales_count"),
            F.sum("total_sale").alias("total_sale"),
        )
    )


def department_expenses(raw_expenses: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate claims by department, month and type, including the amount over the cap.

    Uses raw claims because the final table only stores capped amounts. An employee in multiple
    departments is assigned to the first in sort order to avoid double-counting claims.
    """
    claims_df = raw_expenses.filter(EXPENSE.is_complete()).select(
        *EXPENSE.cleaned(), col("amount").alias("claimed")
    )
    month = trunc("expense_date", "month").alias("month")
    employee_totals_df = claims_df.groupBy("employee_id", month, "expense_type").agg(
        count("*").alias("claims"),
        F.sum("amount").alias("total_amount"),
        F.sum(col("claimed") - col("amount")).alias("amount_over_cap"),
    )
    departments_df = employees.groupBy("employee_id").agg(
        F.min("department").alias("department")
    )
    return (
        look_up(employee_totals_df, departments_df, ["employee_id"])
        .groupBy("department", "month", "expense_type")
        .agg(
            F.sum("claims").alias("claims"),
            count("employee_id").alias("claimants"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("amount_over_cap").alias("amount_over_cap"),
        )
    )


def compute_expense_caps(raw_expenses: DataFrame, sigmas: int = 3) -> DataFrame:
    """Suggest a cap per expense type as ``mean + sigmas * stddev`` after removing outliers."""
    amounts_df = raw_expenses.filter(all_not_null(["category", "amount"])).select(
        col("category").alias("label"), col("amount").alias("value")
    )
    return sigma_clip(amounts_df, sigmas).select(
        col("label").alias("expense_type"),
        col("values").alias("claims"),
        "kept",
        "rounds",
        col("mean").alias("mean_amount"),
        (col("mean") + sigmas * col("deviation")).alias("suggested_cap"),
    )
