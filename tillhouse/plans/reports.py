"""Sales, finance, workforce and device reports, computed directly from the raw table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import devices, finance, sales, workforce
from tillhouse.entities import (
    ATTENDANCE,
    CAMPAIGN,
    DEVICE,
    DEVICE_EVENT,
    EMPLOYEE,
    EXPENSE,
    REVENUE,
    REVIEW,
    SALE,
    STORE,
)
from tillhouse.governance.masks import SALES_MARKETING_ROLE, mask_for_role
from tillhouse.sources.inputs import Inputs


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's three best-selling products and its rank across stores for each."""
    return sales.top_products(Inputs(spark, folder).final(SALE))


def regional_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by region, city and month, with subtotals and a grand total."""
    inputs = Inputs(spark, folder)
    return sales.regional_rollup(inputs.final(SALE), inputs.final(STORE))


def store_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per store with rolling seven-day and year-to-date totals."""
    return sales.daily_trend(Inputs(spark, folder).final(SALE))


def campaign_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's budget with store sales in its period, masked for marketing."""
    inputs = Inputs(spark, folder)
    campaigns_df = mask_for_role(CAMPAIGN, inputs.final(CAMPAIGN), SALES_MARKETING_ROLE)
    return sales.campaign_sales(campaigns_df, inputs.final(SALE))


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale size per store."""
    return sales.sale_quantiles(Inputs(spark, folder).final(SALE))


def lookup_store_revenue(
    spark: SparkSession, folder: str, store_id: str = "ST001"
) -> DataFrame:
    """Return the given store's entries from the final revenue table."""
    return finance.store_revenue(Inputs(spark, folder).final(REVENUE), store_id)


def reconcile_revenue_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile booked revenue with recorded sales by store and month."""
    inputs = Inputs(spark, folder)
    return finance.revenue_against_sales(inputs.final(REVENUE), inputs.final(SALE))


def department_monthly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expense claims by department, month and type, including the amount over the cap."""
    inputs = Inputs(spark, folder)
    return finance.department_expenses(inputs.raw(EXPENSE), inputs.final(EMPLOYEE))


def derive_expense_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a cap for each expense type from its claims, for comparison with the fixed cap."""
    return finance.compute_expense_caps(Inputs(spark, folder).raw(EXPENSE))


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate attendance, reviews and expenses into one row per employee."""
    final = Inputs(spark, folder).final
    return workforce.scorecard(
        final(EMPLOYEE), final(ATTENDANCE), final(REVIEW), final(EXPENSE)
    )


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find employee absence streaks of three or more days."""
    return workforce.find_long_absences(Inputs(spark, folder).final(ATTENDANCE))


def employee_department_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change batches in which each employee joined and left each department."""
    inputs = Inputs(spark, folder)
    return workforce.department_history(inputs.raw(EMPLOYEE), inputs.changes(EMPLOYEE))


def link_duplicate_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each employee ID to a person by matching emails and phone numbers."""
    return workforce.resolve_employee_identities(Inputs(spark, folder).final(EMPLOYEE))


def device_fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return error rates and non-reporting devices by department and device type."""
    inputs = Inputs(spark, folder)
    return devices.fleet_health(inputs.raw(DEVICE), inputs.raw(DEVICE_EVENT))


def error_to_maintenance_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay between each device error and that device's next maintenance."""
    return devices.maintenance_delays(Inputs(spark, folder).raw(DEVICE_EVENT))


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active device counts per day and over a trailing seven-day window."""
    return devices.estimate_active_devices(Inputs(spark, folder).raw(DEVICE_EVENT))


def approx_noisy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that send a disproportionate share of each event type (heavy hitters)."""
    return devices.find_noisy_devices(Inputs(spark, folder).raw(DEVICE_EVENT))
