"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a permutation of the slots in a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts differ by at most one between shards,
and adding or removing a shard reassigns few rows beyond that shard's own. Each row is assigned to
the shard that owns the slot its key hashes to. The table depends only on shard names, not on data.
"""

import hashlib
from collections.abc import Sequence
from itertools import count, cycle, islice
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    split,
    unhex,
    xxhash64,
)

# With at least this many slots per shard, slot counts differ by at most 1%.
SLOTS_PER_SHARD = 100
MIN_SLOTS = 65_537
# Caps the size of the broadcast table while allowing over 160,000 shards.
MAX_SLOTS = 16_777_259


def build_slot_table(shards: Sequence[str], slots: int) -> list[int]:
    """Return a table mapping each slot to the index of its shard in ``shards``."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Shards need names, and different ones")
    if not len(shards) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"The number of slots must be a prime from {len(shards)} to {MAX_SLOTS}"
        )
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    probe_slots = [int.from_bytes(digest[:8], "big") % slots for digest in digests]
    # The table size is prime, so any stride visits every slot.
    strides = [
        int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 for digest in digests
    ]
    table = [-1] * slots
    for shard in islice(
        cycle(sorted(range(len(shards)), key=shards.__getitem__)), slots
    ):
        slot = probe_slots[shard]
        while table[slot] >= 0:
            slot = (slot + strides[shard]) % slots
        table[slot], probe_slots[shard] = shard, slot
    return table


def choose_slot_count(shard_count: int) -> int:
    """Return a prime table size. Reuse it when adding shards, or all rows will be reassigned."""
    return next(filter(_is_prime, count(max(MIN_SLOTS, SLOTS_PER_SHARD * shard_count))))


def plan_shards(
    docs: DataFrame,
    shard_bytes: int = 2**30,
    min_shards: int = 64,
    text_column: str = "text",
) -> list[str]:
    """Return names for enough shards to hold about ``shard_bytes`` of text each."""
    total_bytes = docs.agg(F.sum(octet_length(text_column))).first()[0] or 0
    shard_count = min(
        max(ceil(total_bytes / shard_bytes), min_shards), MAX_SLOTS // SLOTS_PER_SHARD
    )
    return [f"shard-{number:06d}" for number in range(shard_count)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int
) -> DataFrame:
    """Return a DataFrame mapping each ``slot`` to its ``shard``."""
    shard_indices = split(
        lit(",".join(map(str, build_slot_table(shards, slots)))), ","
    ).cast("array<int>")
    hex_names = split(lit(",".join(name.encode().hex() for name in shards)), ",")
    slots_df = spark.range(0, 1, numPartitions=1).select(
        posexplode(shard_indices).alias("slot", "place")
    )
    return slots_df.select(
        "slot", unhex(hex_names[col("place")]).cast("string").alias("shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_columns: Sequence[str] = ("doc_id",),
    slots: int | None = None,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns of those names.

    Requires no shuffle. Rows with equal keys, including duplicate rows and null keys, share a shard.
    Only key columns are read, so texts may be null, empty or of any length. Empty input produces
    empty output.
    """
    slots = slots or choose_slot_count(len(shards))
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, slots))
    hashed_df = df.withColumn(
        "slot", pmod(xxhash64(*key_columns), lit(slots)).cast("int")
    )
    hashed_df = hashed_df.drop("shard")
    return hashed_df.join(lookup_df, hashed_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame, path: str, sort_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by ``shard``, and read them back.

    Rows within a file are pseudorandomly ordered by a hash of ``sort_columns``. A shard that is too
    large for one task, for example because of a hot key, is split across several tasks.
    """
    sorted_df = df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", xxhash64(*sort_columns)
    )
    sorted_df.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )
