import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support.folders import InputFolder, to_arrow_fields
from tests.support.odd_rows import fill_with_edge_case_rows
from tillhouse.schema import Columns, to_ddl
from tillhouse.session import session_builder
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a time zone with DST to expose accidental conversions of timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> InputFolder:
    return InputFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> InputFolder:
    return InputFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> InputFolder:
    return fill_with_edge_case_rows(InputFolder.create(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> InputFolder:
    return InputFolder.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request) -> InputFolder:
    """Parametrize a test over the read-only input folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> InputFolder:
    """Create empty input tables for a test to populate."""
    return InputFolder.create(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_in(monkeypatch):
    """Return a context manager that makes a table's writes fail and asserts the error is raised."""

    def failing_write(*args, **kwargs):
        raise RuntimeError("simulated crash")

    @contextmanager
    def inject_write_failure(table: Table) -> Iterator[None]:
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="simulated crash"
        ):
            patcher.setattr(table, "_write", failing_write)
            yield

    return inject_write_failure


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and column definitions."""

    def build(rows: list[tuple], columns: Columns) -> DataFrame:
        records = [dict(zip(columns, row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(to_arrow_fields(columns)))
        return spark.createDataFrame(table, to_ddl(columns))

    return build


@pytest.fixture
def scheduled():
    """Return a function that stops each streaming query after its first micro-batch.

    The function returns the queries' trigger intervals in seconds.
    """

    def stop_after_first_batch(queries: list[StreamingQuery]) -> list[float]:
        deadline = time.monotonic() + 240
        try:
            for query in queries:
                while not query.recentProgress and time.monotonic() < deadline:
                    query.awaitTermination(0.2)
            return [
                query._jsq.streamingQuery().trigger().intervalMs() / 1000
                for query in queries
            ]
        finally:
            for query in queries:
                query.stop()

    return stop_after_first_batch
