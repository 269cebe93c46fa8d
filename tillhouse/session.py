"""Spark session setup, shared work directories and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Folder

Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

SESSION_SETTINGS = {
    # Large enough to broadcast the keys of a few million changed rows and avoid a shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Eight syncs reuse more plans per minute than the default 100 entries, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow a highly compressed file of a few megabytes to be split across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which don't affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _local_temp_folder()
    return f"{base_dir.rstrip('/')}/tillhouse/{purpose}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in overrides}
    changed_keys = [key for key in overrides if previous[key] != overrides[key]]
    for key in changed_keys:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, previous[key])


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing to shared storage, so executor loss only needs a task retry.

    The returned DataFrame also has size statistics, which help Spark choose a join strategy.
    """
    return _write_and_read_back(df, new_work_path(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose files are deleted on exit."""
    parent, _, name = new_work_path(spark, purpose).rpartition("/")
    folder, counter = Folder(spark, parent), count()
    folder.note_created(name)
    try:
        yield lambda df: _write_and_read_back(df, f"{parent}/{name}/{next(counter)}")
    finally:
        folder.remove_if_created(name)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small tables don't queue behind large ones."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
