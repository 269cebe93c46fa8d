"""Train and apply models on the raw table snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import DEVICE_EVENT, EXPENSE, SALE
from tillhouse.models.device_risk import predict_error_risk
from tillhouse.models.expense_types import predict_expense_types
from tillhouse.models.forecast import forecast_weekly_units
from tillhouse.models.segments import cluster_stores
from tillhouse.sources.inputs import Inputs


def forecast_store_units(
    spark: SparkSession, folder: str, first_week: date = date(2024, 12, 2)
) -> DataFrame:
    """Forecast four weeks of unit sales per store, alongside the prior week's units."""
    return forecast_weekly_units(Inputs(spark, folder).final(SALE), first_week)


def segment_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into four segments by volume, basket size and price level."""
    return cluster_stores(Inputs(spark, folder).final(SALE))


def classify_expense_category(
    spark: SparkSession, folder: str, settled_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the type of each recent or unlabeled expense claim from its description."""
    return predict_expense_types(Inputs(spark, folder).raw(EXPENSE), settled_before)


def predict_device_errors(
    spark: SparkSession, folder: str, as_of: date = date(2024, 12, 18)
) -> DataFrame:
    """Predict each device's probability of reporting an error in the next two weeks."""
    return predict_error_risk(Inputs(spark, folder).raw(DEVICE_EVENT), as_of)
