"""Tests for physical plan properties that matter at scale but do not affect query results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, when

from tests.support.compare import get_executed_plan
from tillhouse.entities import ATTENDANCE, SALE
from tillhouse.operators.joins import look_up, with_keys, without_keys
from tillhouse.plans import loads, reports, tiles
from tillhouse.session import new_work_path
from tillhouse.sources.external import ExternalTable
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.stages import WHOLE_FILE_PARSER
from tillhouse.streaming.arrivals import ingest_job


@pytest.fixture
def nothing_is_small(settings):
    """Disable broadcast joins and lower AQE thresholds so test data behaves like a large table."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    settings({"spark.sql.debug.maxToStringFields": "200"})


def make_skewed_df(spark):
    key = when(col("id") % 3 > 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), expr("uuid() AS filler")
    )


@pytest.mark.parametrize("join", [look_up, with_keys, without_keys])
def test_join_with_aggregated_side_splits_skewed_partitions(
    spark, nothing_is_small, join
):
    df = make_skewed_df(spark)
    assert "skew=true" in get_executed_plan(
        join(df, df.groupBy("key").count(), ["key"])
    )


def test_file_stream_pushes_down_stage_filter_and_avoids_shuffle(
    spark, sample, warehouse
):
    plans = []
    job = replace(
        ingest_job(warehouse, Inputs(spark, sample.path), SALE),
        write=lambda files, label: plans.append(
            get_executed_plan(WHOLE_FILE_PARSER.parse(SALE, files))
        ),
    )
    query = job._start(availableNow=True)
    query.awaitTermination()
    assert "EqualTo(stage_name,sale)" in query._jsq.explainInternal(False)
    assert plans and "Exchange" not in plans[0]


@pytest.mark.parametrize(
    "query",
    [
        tiles.tile_store_totals,
        tiles.tile_product_units,
        reports.campaign_period_sales,
        reports.error_to_maintenance_delay,
        reports.top_products_per_store,
        loads.validate_stage_files,
    ],
)
def test_query_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, sample, query
):
    plan = get_executed_plan(query(spark, sample.path))
    for node in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert node not in plan


def test_filters_are_pushed_down(spark, sample):
    store_revenue_df = reports.lookup_store_revenue(spark, sample.path)
    assert "EqualTo(store_id,ST001)" in get_executed_plan(store_revenue_df)
    attendance_df = tiles.tile_attendance(spark, sample.path, date(2024, 12, 1), None)
    plan = get_executed_plan(attendance_df)
    assert (
        "GreaterThanOrEqual(date_atten,2024-12-01)" in plan
        and "LessThanOrEqual" not in plan
    )


def test_files_are_parsed_once(spark, sample):
    external_table = ExternalTable.over_stage(
        ATTENDANCE, Inputs(spark, sample.path).files()
    )
    for df in (
        external_table.rows,
        loads.scan_whole_records(spark, sample.path),
        loads.infer_stage_schemas(spark, sample.path),
    ):
        assert get_executed_plan(df).count("from_json(ArrayType(ArrayType(MapType") == 1


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_work_path(spark, "a").startswith(checkpoint_dir)
    assert new_work_path(spark, "a") != new_work_path(spark, "a")
