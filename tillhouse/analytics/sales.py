"""Reports on the final sales table. Each aggregates sales before any join or window function."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.operators.joins import look_up
from tillhouse.operators.timelines import sum_over_periods

SALE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def top_products(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each store's top products, with chain-wide units and the store's rank per product."""
    units_df = sales.groupBy("store_id", "product").agg(
        F.sum("quantity_sold").alias("units_sold")
    )
    product_rank_window = Window.partitionBy("store_id").orderBy(
        desc("units_sold"), "product"
    )
    top_products_df = units_df.withColumn(
        "product_rank", row_number().over(product_rank_window)
    ).filter(col("product_rank") <= top_n)

    # Ranking stores directly would put all of a product's stores in one task. Counting stores per
    # units_sold value first makes the window grow only with the square root of total units sold.
    product_window = Window.partitionBy("product")
    higher_sales_window = product_window.orderBy(desc("units_sold")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    store_ranks_df = (
        units_df.groupBy("product", "units_sold")
        .agg(count("*").alias("stores"))
        .select(
            "product",
            "units_sold",
            F.sum(col("units_sold") * col("stores"))
            .over(product_window)
            .alias("chain_units"),
            (zeroifnull(F.sum("stores").over(higher_sales_window)) + 1)
            .cast("int")
            .alias("store_rank"),
        )
    )
    return look_up(top_products_df, store_ranks_df, ["product", "units_sold"]).select(
        "store_id", "product_rank", "product", "units_sold", "chain_units", "store_rank"
    )


def regional_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up sales from region, city and month (level 3) to the grand total (level 0).

    A store with multiple locations is assigned to the first in sort order to avoid double-counting.
    """
    monthly_sales_df = sales.groupBy(
        "store_id", trunc("sale_date", "month").alias("month")
    ).agg(
        count("*").alias("sales_count"),
        F.sum("quantity_sold").alias("units_sold"),
        *_sums("total_sale"),
    )
    locations_df = (
        stores.groupBy("store_id")
        .agg(F.min(struct("region", "city")).alias("place"))
        .select("store_id", "place.*")
    )
    dimensions = ("region", "city", "month")
    measures = ("sales_count", "units_sold", "total_sale")
    return (
        look_up(monthly_sales_df, locations_df, ["store_id"])
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            *_sums(*measures),
        )
        .select("level", *dimensions, *measures)
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return daily, trailing seven-day and year-to-date totals per store and sale date."""
    epoch_day = unix_date("sale_date")
    trailing_week_window = (
        Window.partitionBy("store_id").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("store_id", year("sale_date")).orderBy(epoch_day)
    return (
        sales.groupBy("store_id", "sale_date")
        .agg(F.sum("total_sale").alias("day_total"))
        .withColumn("week_total", F.sum("day_total").over(trailing_week_window))
        .withColumn("year_to_date", F.sum("day_total").over(ytd_window))
    )


def campaign_sales(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each campaign with its store's sales for the period and its sales-to-budget ratio."""
    facts_df = sales.select(
        "store_id",
        col("sale_date").alias("day"),
        lit(1).alias("sales_count"),
        "total_sale",
    )
    totals_df = sum_over_periods(
        campaigns,
        facts_df,
        "store_id",
        "start_date",
        "end_date",
        ["sales_count", "total_sale"],
    )
    positive_budget = when(col("budget") > 0, col("budget"))
    return totals_df.withColumn("sales_per_budget", col("total_sale") / positive_budget)


def sale_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per store, with rank error within ``1 / accuracy``.

    Sketches are built per task and merged, which avoids collecting or sorting a store's sales.
    """
    estimates = percentile_approx("total_sale", list(SALE_QUANTILES.values()), accuracy)
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(SALE_QUANTILES)
    ]
    return (
        sales.groupBy("store_id")
        .agg(count("*").alias("sales_count"), estimates.alias("estimates"))
        .select("store_id", "sales_count", *quantile_columns)
    )
