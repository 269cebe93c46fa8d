"""Weekly unit sales forecasts using exponential smoothing, computed in a single aggregation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, floor, greatest, lit, when

HALF_LIFE_WEEKS = 13
# Tills whose clocks were reset report sale dates on or before this day.
LAST_PLACEHOLDER_DAY = date(1970, 1, 1)


def forecast_weekly_units(
    sales: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast each store's weekly units starting at ``first_week``, using only earlier sales.

    Weekly sales fluctuate around a slowly changing level, so the forecast is an exponentially
    weighted mean with a half-life of one quarter. Weeks without sales count as zero, but only after
    the store's first sale, so new stores aren't penalized for the weeks before they opened.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    age_weeks = floor((datediff(lit(first_week), "sale_date") - 1) / 7)
    has_valid_date = col("sale_date") > LAST_PLACEHOLDER_DAY
    units = col("quantity_sold")
    history = (
        sales.filter(col("sale_date") < first_week)
        .groupBy("store_id")
        .agg(
            F.sum(when(age_weeks == 0, units).otherwise(0)).alias("last_week_units"),
            F.sum(units * F.pow(lit(decay), age_weeks)).alias("weighted_units"),
            F.max(when(has_valid_date, age_weeks + 1)).alias("weeks_open"),
        )
    )
    total_weight = (1 - F.pow(lit(decay), "weeks_open")) / (1 - decay)
    week_starts = [
        first_week + timedelta(weeks=offset) for offset in range(horizon_weeks)
    ]
    return history.select(
        "store_id",
        explode(lit(week_starts)).alias("week_start"),
        "last_week_units",
        greatest(col("weighted_units") / total_weight, lit(0.0)).alias(
            "forecast_units"
        ),
    )
