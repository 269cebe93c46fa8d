"""Shared DataFrame helpers for materialization, sampling, tiling and component labelling."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse import session
from tillhouse.operators.joins import look_up
from tillhouse.session import Store

# Shuffle files are never reread once a table is materialized, so free their disk space right away.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_utf8(text_column).alias("text"),
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to shared storage, so results that read them survive executor loss."""
    with session.settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return session.materialize(rows, purpose)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose files are deleted when the context exits."""
    with session.settings(spark, _SHUFFLE_CLEANUP_CONF), session.scratch(
        spark, purpose
    ) as store:
        yield store


def draw(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows uniformly by key hash, or return all rows if there are fewer."""
    # Pre-filtering bounds the input to the final sort and limit, regardless of the task count.
    fraction = 2 * max_rows / max(rows.count(), 1)
    return rows.filter(draw(key) < fraction).orderBy(draw(key), key).limit(max_rows)


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_sizes: tuple[int, int],
    store: Store,
    size: Column | None = None,
) -> DataFrame:
    """Compare each pair of left and right rows that share a join key once, in bounded-size tasks.

    Within a key, both sides are hash-partitioned by ``id`` into blocks, and ``compare`` is called
    on each pair of left and right blocks (a tile). A key that fits in one block per side is
    shuffled once; a hot key is spread over as many tasks as it needs. Block sizes are measured by
    ``size`` if given, and otherwise in rows.
    """
    is_left = col("is_left")
    size = lit(1) if size is None else size
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False)), allowMissingColumns=True
    )
    block_counts = combined.groupBy(*join_keys).agg(
        ceil(F.sum(when(is_left, size)) / block_sizes[0]).alias("lefts"),
        ceil(F.sum(when(~is_left, size)) / block_sizes[1]).alias("rights"),
    )
    tiled = (
        look_up(
            combined, store(block_counts.filter("lefts > 0 AND rights > 0")), join_keys
        )
        .filter("lefts IS NOT NULL")
        .withColumn("own", expr("pmod(xxhash64(id), if(is_left, lefts, rights))"))
        .withColumn(
            "other", expr("explode(sequence(0L, if(is_left, rights, lefts) - 1))")
        )
        .withColumn(
            "tile", expr("if(is_left, own * rights + other, other * rights + own)")
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        return compare(
            tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        )

    tiles = tiled.select(*combined.columns, "tile").groupBy(*join_keys, "tile")
    return tiles.applyInArrow(compare_tile, schema)


def label_by_min_node(components: DataFrame) -> DataFrame:
    """Return each ``node`` with ``smallest``, the minimum node in its ``component``."""
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return look_up(components, min_nodes, ["component"]).select("node", "smallest")
