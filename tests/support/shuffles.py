"""Helpers for measuring a job's shuffle write size."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.folders import InputFolder
from tillhouse.entities import REVENUE, SALE, STORE
from tillhouse.plans import Query

NUM_SALES = 30_000
# This budget is below the cost of shuffling the sales once with their fingerprints included.
MAX_SHUFFLE_BYTES_PER_SALE = 55
# Gives each store about one sale per period, to mimic the key cardinality of a very large table.
LARGE_STORE_COUNT = 5_000


def add_synthetic_sales(folder: InputFolder, num_stores: int = 8) -> None:
    """Add synthetic sales and stores, with changes spread across the year."""
    randrange = random.Random(1).randrange

    def make_sale(index: int) -> tuple:
        sale_date = date(2024, 1, 1) + timedelta(randrange(366))
        price = randrange(4) + 0.25
        return (
            f"S{index:06d}",
            f"ST{randrange(num_stores)}",
            "Pan",
            2,
            price,
            2 * price,
            "Cash",
            sale_date,
        )

    sales = [make_sale(index) for index in range(NUM_SALES)]
    folder.add_raw(SALE, sales)
    folder.add_raw(
        STORE, [(f"ST{n}", "Town", "555-0100", "East", "Kim", "Shop") for n in range(8)]
    )
    folder.add_raw(REVENUE, [("R1", "ST1", "10", date(2024, 1, 1), "North")])
    folder.add_changes(
        SALE, [(n % 6 + 1, "DELETE", False, sales[n]) for n in range(300)]
    )
    lines = [",".join(map(str, make_sale(NUM_SALES + index))) for index in range(100)]
    folder.land({"sale/late.csv": "\n".join(["header", *lines])})


def measure_shuffle_bytes_per_sale(
    spark: SparkSession, folder: InputFolder, query: Query, num_stores: int = 8
) -> float:
    add_synthetic_sales(folder, num_stores)
    return (
        measure_shuffle_bytes(spark, lambda: query(spark, folder.path).collect())
        / NUM_SALES
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    # Spark's ContextCleaner deletes files from finished shuffles, so record sizes as files appear.
    existing_files = list_shuffle_files()
    file_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future, finished = pool.submit(job), False
        while not finished:
            finished = bool(wait([future], timeout=0.1).done)
            for path in list_shuffle_files() - existing_files - file_sizes.keys():
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        future.result()
    assert file_sizes
    return sum(file_sizes.values())
