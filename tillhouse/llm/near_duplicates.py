"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact verification.

Texts with identical shingle bags are linked up front and reduced to one representative. The rest
are compared only within a shared LSH bucket, and no bucket is ever expanded into all its pairs:

1. Compare each member with the bucket's *leader*, its shortest text. This resolves pairs and
   duplicate groups of any size in linear time.
2. In buckets that still span several clusters, prune members that share too few shingles with other
   clusters to match. This removes texts that only quote a common passage.
3. Compare the remaining candidates exactly, in tiles of bounded size, skipping pairs within the
   bucket's largest cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays, bag_minhash
from tillhouse.llm.frames import (
    compare_in_tiles,
    select_id_and_text,
    label_by_min_node,
    scratch,
    stored,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import look_up
from tillhouse.session import Store

_BATCH_BYTES = 2**18
# Per-text overhead: even a one-word text samples about a thousand points to fill its signature.
_BYTES_PER_TEXT = 512
# About 100 MB when broadcast.
_MAX_BROADCAST_IDS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two shingle bags to match.
        bands: Number of LSH bands, each with ``band_slots`` signature slots. The default false
            negative rate is 1 in 14,000 at a similarity of 0.8, and 2 in a billion at 0.9.
        tile_shingles: Number of shingles on each side of a comparison tile. Doesn't affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_slots: int = 5
    tile_shingles: int = 2**18

    def is_reached(self, overlap, weight, other_weight):
        """Check whether weighted Jaccard meets the threshold, for scalars, arrays or columns."""
        return overlap / (weight + other_weight - overlap) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``kept`` for every row.

    A document is kept if its id equals its ``class_id``. Null, empty and blank texts never match,
    and a text shorter than one shingle only matches the same words. Rows with the same id are one
    document, linked through any of their texts. A row with a null id is kept, with a null
    ``class_id``. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return look_up(
        texts.select("doc_id"), _find_duplicates(texts, config), ["doc_id"]
    ).select(
        "doc_id",
        coalesce("original", "doc_id").alias("class_id"),
        col("original").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    when cast to a string.
    """
    duplicates = _find_duplicates(
        select_id_and_text(docs, id_column, text_column), config
    )
    rows = docs.select(
        docs[id_column].cast("bigint").alias("doc_id"),
        xxhash64(docs[text_column]).alias("version"),
        struct("*").alias("row"),
    )
    canonical_rows = rows.join(duplicates, "doc_id", "left_anti")
    # Ids are usually unique. Checking that shuffles only the ids and avoids shuffling the texts.
    if rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return canonical_rows.select("row.*")
    tiebreaker = col("row").withField(text_column, lit("")).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "version").orderBy(tiebreaker)
    )
    return (
        canonical_rows.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select("row.*")
    )


def _find_duplicates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each non-canonical ``doc_id`` to ``original``, the lowest id in its cluster."""
    texts = texts.filter("doc_id IS NOT NULL").withColumnRenamed("doc_id", "id")
    with scratch(texts.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_lsh_buckets(texts, config))
        canonical_ids = signatures.groupBy("fingerprint").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        canonical_ids = store(canonical_ids.filter("first < last").drop("last"))
        signatures = look_up(signatures, canonical_ids, ["fingerprint"])
        exact_duplicates = signatures.filter("id > first").select("id", "first")

        members = store(
            _find_bucket_members(signatures.filter("first IS NULL OR id = first"))
        )
        bags = store(_shingle_texts(_fetch_member_texts(members, texts, store), config))
        edges = _link_to_leaders(members, bags, config).union(exact_duplicates)
        clusters = connected_components(edges.toDF("node", "other"))

        candidates = store(
            _filter_multi_cluster_buckets(_get_remaining_candidates(members, clusters))
        )
        if not candidates.isEmpty():
            merge_mapping = connected_components(
                _find_cross_cluster_edges(candidates, bags, config, store)
            )
            clusters = _merge_clusters(clusters, merge_mapping)
        duplicates = label_by_min_node(clusters).filter("node > smallest")
        return stored(duplicates.toDF("doc_id", "original"), "duplicates")


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[tuple]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES, _BYTES_PER_TEXT):
        yield batch["id"], *bag_minhash.build_shingle_bags(
            batch["text"], config.shingle_words
        )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the bag fingerprint, shingle count and LSH buckets of each text that has words."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in _iter_shingle_batches(batches, config):
            signatures = bag_minhash.compute_signatures(
                shingles, offsets, config.bands * config.band_slots
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            buckets = arrays.pack_matrix(
                bag_minhash.hash_bands(signatures, config.bands)
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "fingerprint": digests,
                    "weight": np.diff(offsets),
                    "buckets": buckets,
                }
            )

    schema = "id bigint, fingerprint binary, weight bigint, buckets array<bigint>"
    return texts.mapInArrow(hash_batches, schema).filter("weight > 0")


def _fetch_member_texts(
    members: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Semi-join texts to member ids, broadcasting the ids when they fit to avoid a text shuffle."""
    ids = store(members.select("id").distinct())
    return texts.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, "id", "semi"
    )


def _shingle_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in _iter_shingle_batches(batches, config):
            bags = arrays.pack_binary(bag_minhash.numbered(shingles, offsets), offsets)
            yield pa.record_batch({"id": ids, "bag": bags})

    return texts.distinct().mapInArrow(build_bags, "id bigint, bag binary")


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's leader and its weight."""
    postings = signatures.select("id", "weight", explode("buckets").alias("bucket"))
    # Pack (weight, id) into one sortable number. Unlike a struct, it allows a hash aggregation.
    leader_key = expr("min(CAST(weight AS DECIMAL(12)) * 1e20BD + id)")
    buckets = (
        postings.groupBy("bucket")
        .agg(
            leader_key.alias("shortest"),
            F.min("weight").alias("lightest"),
            count("*").alias("size"),
        )
        .filter("size > 1")
        .selectExpr(
            "bucket",
            "size",
            "lightest",
            "bigint(shortest - lightest * 1e20BD) AS leader",
        )
    )
    return look_up(postings, buckets, ["bucket"]).filter("size > 1")


def _link_to_leaders(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = arrays.unpack_binary(batch["bag"], np.int64)
            leader_shingles, leader_offsets = arrays.unpack_binary(
                batch["leader_bag"], np.int64
            )
            pairs = zip(
                np.split(shingles, offsets[1:-1]),
                np.split(leader_shingles, leader_offsets[1:-1]),
            )
            overlaps = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
            )
            is_match = config.is_reached(
                overlaps, np.diff(offsets), np.diff(leader_offsets)
            )
            yield batch.select(["id", "leader"]).filter(is_match)

    leader_weight = col("lightest")
    may_match = config.is_reached(leader_weight, leader_weight, col("weight"))
    pairs = (
        members.filter("id <> leader")
        .filter(may_match)
        .select("id", "leader")
        .distinct()
    )
    pairs_with_bags = look_up(
        look_up(pairs, bags.toDF("leader", "leader_bag"), ["leader"]), bags, ["id"]
    )
    return pairs_with_bags.mapInArrow(verify_pairs, "id bigint, leader bigint")


def _get_remaining_candidates(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members not yet compared with each other, labelled with their current cluster."""
    non_leaders = members.filter("size > 2 AND id <> leader").drop("size", "leader")
    labelled = look_up(non_leaders, clusters.withColumnRenamed("node", "id"), ["id"])
    return labelled.withColumn("component", coalesce("component", "id"))


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span several clusters, with the largest cluster as ``main``."""
    largest_clusters = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
        .select("bucket", col("largest.component").alias("main"))
    )
    return look_up(members.drop("main"), largest_clusters, ["bucket"]).filter(
        "main IS NOT NULL"
    )


def _find_cross_cluster_edges(
    candidates: DataFrame, bags: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    candidate_bags = look_up(
        candidates.select("id", "component").distinct(), bags, ["id"]
    )
    max_overlap = least("shared", "weight")
    weight = col("weight")
    # Upper bound: the best match has only the shared shingles, but is no shorter than the leader.
    may_match = config.is_reached(
        max_overlap, weight, greatest(max_overlap, col("lightest"))
    )
    with_counts = look_up(
        candidates, _count_cross_cluster_shingles(candidate_bags), ["id"]
    )
    eligible = store(with_counts.filter(col("shared").isNotNull() & may_match))
    eligible_with_bags = store(
        look_up(_filter_multi_cluster_buckets(eligible), bags, ["id"])
    )
    return compare_in_tiles(
        eligible_with_bags.filter("component <> main"),
        eligible_with_bags,
        ["bucket"],
        lambda left, right: _compare_bags(left, right, config),
        "node bigint, other bigint",
        (config.tile_shingles, config.tile_shingles),
        store,
        size=weight,
    )


def _count_cross_cluster_shingles(candidate_bags: DataFrame) -> DataFrame:
    """Count the shingles of each text that also occur in another cluster."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bag", _BATCH_BYTES):
            shingles, offsets = arrays.unpack_binary(batch["bag"], np.int64)
            rows = batch.select(["id", "component"]).take(
                arrays.offsets_to_row_indices(offsets)
            )
            yield rows.append_column("shingle", pa.array(shingles))

    shingles = candidate_bags.mapInArrow(
        explode_shingles, "id bigint, component bigint, shingle bigint"
    )
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("bridges"))
        .filter("bridges")
    )
    matches = look_up(shingles, cross_cluster_shingles, ["shingle"]).filter("bridges")
    return matches.groupBy("id").agg(count("*").alias("shared"))


def _compare_bags(
    left: pa.Table, right: pa.Table, config: SimilarityConfig
) -> pa.Table:
    """Return a minimal set of edges between clusters that connects all similar texts in a tile."""
    left_shingles, left_offsets = arrays.unpack_binary(
        left["bag"].combine_chunks(), np.int64
    )
    right_shingles, right_offsets = arrays.unpack_binary(
        right["bag"].combine_chunks(), np.int64
    )
    order = right_shingles.argsort()
    right_weights = np.diff(right_offsets)
    right_shingles, right_rows = (
        right_shingles[order],
        arrays.offsets_to_row_indices(right_offsets)[order],
    )
    clusters = np.concatenate([side["component"].to_numpy() for side in (left, right)])
    sources = []
    targets = []
    right_clusters = clusters[len(left) :]
    for row, (start, stop) in enumerate(pairwise(left_offsets.tolist())):
        if (right_clusters == clusters[row]).all():
            continue
        low, high = (
            right_shingles.searchsorted(left_shingles[start:stop], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            right_rows[arrays.expand_ranges(low, high - low)], minlength=len(right)
        )
        matched_clusters = right_clusters[
            config.is_reached(overlaps, stop - start, right_weights)
        ]
        clusters_to_merge = np.setdiff1d(matched_clusters, clusters[row]).tolist()
        sources += [int(clusters[row])] * len(clusters_to_merge)
        targets += clusters_to_merge
        clusters[np.isin(clusters, clusters_to_merge)] = clusters[row]
    return pa.table(
        {"node": pa.array(sources, pa.int64()), "other": pa.array(targets, pa.int64())}
    )


def _merge_clusters(clusters: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Merge the clusters that ``merge_mapping`` connects, including singletons."""
    joined = look_up(clusters, merge_mapping.toDF("component", "joint"), ["component"])
    relabelled = joined.select(
        "node", coalesce("joint", "component").alias("component")
    )
    return relabelled.unionByName(merge_mapping).distinct()
