"""Tests that models outperform their baselines on holdout data without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import when

from tests.support.compare import assert_same_rows
from tillhouse.entities import DEVICE_EVENT, EXPENSE, SALE
from tillhouse.models.device_risk import predict_error_risk
from tillhouse.models.expense_types import predict_expense_types
from tillhouse.models.forecast import forecast_weekly_units
from tillhouse.models.segments import cluster_stores
from tillhouse.plans import predictions
from tillhouse.plans.sql import get_standalone_sql
from tillhouse.sources.inputs import Inputs

FINAL_SALES_SQL = f"({get_standalone_sql('backfill_sales')})"


def test_forecast_outperforms_naive_baseline(spark, larger_sample):
    weekly_sales = larger_sample.sql(
        f"SELECT store_id, date_trunc('week', sale_date)::DATE, sum(quantity_sold)"
        f" FROM {FINAL_SALES_SQL} GROUP BY ALL"
    )
    actuals = {(store, week): units for store, week, units in weekly_sales}
    rows = predictions.forecast_store_units(spark, larger_sample.path).collect()
    assert len(rows) == 4 * len(
        {store for store, week in actuals if week < date(2024, 12, 2)}
    )
    assert all(
        r.last_week_units == actuals.get((r.store_id, date(2024, 11, 25)), 0)
        for r in rows
    )
    abs_error = sum(abs(row.forecast_units - actuals.get(row[:2], 0)) for row in rows)
    assert abs_error <= 0.9 * sum(
        abs(row.last_week_units - actuals.get(row[:2], 0)) for row in rows
    )

    train_df = (
        Inputs(spark, larger_sample.path).final(SALE).filter("sale_date < '2024-12-02'")
    )
    assert_same_rows(forecast_weekly_units(train_df, date(2024, 12, 2)), rows)


def test_forecast_uses_full_sales_history(frame):
    schema = {"store_id": "string", "quantity_sold": "bigint", "sale_date": "date"}
    forecast_df = forecast_weekly_units(
        frame([("A", 500, date(2021, 1, 4))], schema), date(2024, 12, 2)
    )
    assert forecast_df.first().forecast_units > 0


def test_segments_explain_most_variance(spark, larger_sample):
    rows = predictions.segment_stores(spark, larger_sample.path).collect()
    profiles = larger_sample.sql(
        f"SELECT store_id, count(*), avg(quantity_sold), avg(sale_price) FROM {FINAL_SALES_SQL}"
        " GROUP BY ALL HAVING count(*) >= 30"
    )
    assert_same_rows([row[:4] for row in rows], profiles)

    features = np.array([(np.log(row[1]), row[2], row[3]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    clusters = [features[segments == segment] for segment in range(4)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert inertia <= 0.42 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_stores_with_identical_features_share_segment(spark, kinds):
    sales_df = spark.range(300).selectExpr(
        "string(id % 6) AS store_id",
        "1 AS quantity_sold",
        f"id % {kinds} AS sale_price",
    )
    rows = cluster_stores(sales_df).collect()
    assert len(rows) == 6
    assert len({(row.mean_price, row.segment) for row in rows}) == kinds


def test_expense_types_are_predicted_without_label_leakage(spark, larger_sample):
    rows = predictions.classify_expense_category(spark, larger_sample.path).collect()
    claims_to_score = larger_sample.sql(
        "SELECT expense_id, dates, comments, category FROM finance_expenses_raw WHERE comments"
        " IS NOT NULL AND (category IS NULL OR dates IS NULL OR dates >= '2024-10-01')"
    )
    assert_same_rows([row[:4] for row in rows], claims_to_score)
    assert (
        np.mean(
            [row.category == row.predicted_category for row in rows if row.category]
        )
        >= 0.75
    )

    raw_df = Inputs(spark, larger_sample.path).raw(EXPENSE)
    masked_df = raw_df.withColumn(
        "category", when(raw_df.dates < date(2024, 10, 1), raw_df.category)
    )
    rescored_df = predict_expense_types(masked_df, date(2024, 10, 1)).select(
        "comments", "predicted_category"
    )
    assert_same_rows(
        rescored_df, [(row.comments, row.predicted_category) for row in rows]
    )


@pytest.mark.parametrize("types", [[], ["Meals"], ["Meals", "Travel"]])
def test_predicts_known_type_for_unseen_and_empty_comments(frame, types):
    claims = [
        ("X", "E", category, 1, date(2024, 1, 1), category.lower())
        for category in types
    ]
    claims += [("X", "E", None, 1, None, comment) for comment in ("", "never seen")]
    rows = predict_expense_types(
        frame(claims, EXPENSE.raw_columns), date(2024, 10, 1)
    ).collect()
    assert [row.predicted_category in (types or [None]) for row in rows] == [True, True]


def test_classifier_handles_thousands_of_classes(frame):
    days = (date(2024, 1, 1), None)
    claims = [
        ("X", "E", f"type{n}", 1, day, f"word{n} w{n % 99}")
        for n in range(5000)
        for day in days
    ]
    rows = predict_expense_types(
        frame(claims, EXPENSE.raw_columns), date(2024, 10, 1)
    ).collect()
    assert len(rows) == 5000 and all(
        row.category == row.predicted_category for row in rows
    )


def test_failing_devices_have_higher_risk_scores(spark, larger_sample):
    rows = predictions.predict_device_errors(spark, larger_sample.path).collect()
    history = larger_sample.sql(
        "SELECT device_id, count(*), count(*) FILTER (event_type = 'Error') FROM it_live_raw"
        " WHERE device_id IS NOT NULL AND event_timestamp < '2024-12-18' GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], history)

    failed_devices = larger_sample.sql(
        "SELECT DISTINCT device_id FROM it_live_raw WHERE event_type = 'Error'"
        " AND event_timestamp >= '2024-12-18' AND event_timestamp < '2025-01-01'"
    )
    labels = np.array([(row.device_id,) in failed_devices for row in rows])
    scores = np.array([row.error_probability for row in rows])
    assert (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2 >= 0.72
    assert ((scores - labels) ** 2).mean() < labels.var()

    events_df = Inputs(spark, larger_sample.path).raw(DEVICE_EVENT)
    train_df = events_df.filter("event_timestamp < TIMESTAMP_NTZ '2024-12-18'")
    assert_same_rows(predict_error_risk(train_df, date(2024, 12, 18)), rows)


def test_predictions_stay_in_range_on_any_input(spark, data):
    forecasts = predictions.forecast_store_units(spark, data.path).collect()
    assert all(0 <= row.forecast_units < float("inf") for row in forecasts)
    risks = predictions.predict_device_errors(spark, data.path).collect()
    assert all(0 <= row.error_probability <= 1 for row in risks)
    segments = predictions.segment_stores(spark, data.path).collect()
    assert all(row.segment in range(4) for row in segments)
