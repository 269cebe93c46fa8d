"""Approximate cosine nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and added, with the rank, to each of
those pivots' posting lists. A query reads the posting lists of its own nearest pivots, ranks the
vectors by Spearman's footrule distance, and reranks the top candidates by exact cosine similarity.

The index is partitioned by vector into evenly sized shards, so hot pivots and duplicate vectors
cause no task skew. Queries are sent to the shards in blocks, and each shard returns only its top k.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number, size

from tillhouse.llm import arrays
from tillhouse.llm.frames import compare_in_tiles, scratch, stored
from tillhouse.llm.vectors import (
    is_valid_vector,
    to_normalized_matrix,
    deduplicate_by_id,
    sample_matrix,
)

_BATCH_ROWS = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """Holds the pivots and each vector's ``id``, ``vector``, ``width`` and ``permutation``."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 1024,
        depth: int = 96,
        sample_rows: int = 4096,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PermutationIndex":
        """Index every vector by its ``depth`` nearest pivots, chosen among ``sample_rows`` vectors.

        Rows are skipped if their id is null, or if their vector is null, empty or zero or has a
        null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
        Other columns are ignored, and empty input produces an empty index.
        """
        with scratch(embeddings.sparkSession, "vectors") as store:
            vectors = store(_select_valid_vectors(embeddings, id_column, vector_column))
            pivot_vectors = _select_farthest_pivots(
                sample_matrix(vectors, sample_rows), pivots
            )
            depth = min(depth, len(pivot_vectors))
            entries = stored(
                _with_permutations(vectors, pivot_vectors, depth), "permutations"
            )
        return cls(pivot_vectors, depth, entries)

    def search(
        self,
        queries: DataFrame,
        count: int = 5,
        first_look: int = 128,
        shard_rows: int = 8192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top matches.

        The score is the exact cosine similarity in double precision, and ties go to the lower id.
        Results exclude the query's own id and vectors of a different dimension. A query gets fewer
        than ``count`` rows if too few vectors qualify. Queries are validated and deduplicated as in
        :meth:`build`.

        Args:
            first_look: Initial number of candidates to rerank per shard. It is doubled, with no
                upper limit, until the extra candidates no longer change the result.
            shard_rows: Number of vectors per shard and of queries per block.
        """
        encoded_queries = _with_permutations(
            _select_valid_vectors(queries, id_column, vector_column),
            self.pivots,
            self.depth,
        )
        shard_results = compare_in_tiles(
            encoded_queries,
            self.entries,
            ["width"],
            partial(
                _search_shard,
                len(self.pivots),
                self.depth,
                count,
                max(first_look, count),
            ),
            "query_id bigint, vec_id bigint, score double",
            (shard_rows, shard_rows),
            partial(stored, purpose="shard-counts"),
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = shard_results.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(self, queries: DataFrame, **options) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds with these options.

        The ground truth comes from a brute-force search, so pass only a sample of queries for a
        large index. Returns 1 if there are no true neighbours.
        """
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search(
            queries, **options | {"first_look": sys.maxsize}
        ).select(*join_keys)
        joined = ground_truth.join(self.search(queries, **options), join_keys, "left")
        num_found, num_expected = joined.agg(F.count("rank"), F.count("*")).first()
        return num_found / num_expected if num_expected else 1.0


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = deduplicate_by_id(df, id_column, vector=col(vector_column))
    return vectors.filter(is_valid_vector("vector")).withColumn("width", size("vector"))


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so that a dense cluster contributes only a few."""
    if not len(sample):
        return np.ones((1, 1))
    pivot_indices = [0]
    max_similarity = sample @ sample[0]
    while len(pivot_indices) < min(count, len(sample) * 2 // 3):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[pivot_indices[-1]])
    return sample[pivot_indices]


def _with_permutations(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    def iter_nearest_pivots(batch: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(batch), _BATCH_ROWS):
            distances = (
                -to_normalized_matrix(
                    batch[start : start + _BATCH_ROWS], pivots.shape[1]
                )
                @ pivots.T
            )
            nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            yield np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    @arrow_udf("array<int>")
    def permutation(batch: pa.Array) -> pa.Array:
        return arrays.pack_matrix(np.concatenate(list(iter_nearest_pivots(batch))))

    return vectors.withColumn("permutation", permutation("vector"))


class InvertedIndex:
    """Posting lists for one shard, mapping each pivot to (vector, pivot rank) pairs."""

    def __init__(self, permutations: np.ndarray, pivot_count: int):
        self._size, self._depth = permutations.shape
        postings = permutations.argsort(axis=None, kind="stable")
        self._vectors, ranks = np.divmod(postings, self._depth)
        self._places = ranks.astype(np.int16)
        self._lengths = np.bincount(permutations.ravel(), minlength=pivot_count)
        self._starts = arrays.lengths_to_offsets(self._lengths)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``permutation``. Missing pivots rank last."""
        depth = self._depth
        lengths = self._lengths[permutation]
        posting_indices = arrays.expand_ranges(self._starts[permutation], lengths)
        max_ranks = np.maximum(
            self._places[posting_indices],
            np.repeat(np.arange(depth, dtype=np.int16), lengths),
        )
        # Start from the distance of disjoint rankings and subtract both penalties per shared pivot.
        reduction = np.bincount(
            self._vectors[posting_indices], depth - max_ranks, self._size
        )
        return depth * (depth + 1) - 2 * reduction.astype(np.int64)


def _search_shard(
    pivot_count: int,
    depth: int,
    count: int,
    first_look: int,
    queries: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    def unpack_permutations(table: pa.Table) -> np.ndarray:
        return arrays.unpack_lists(table["permutation"])[0].reshape(-1, depth)

    index = InvertedIndex(unpack_permutations(shard), pivot_count)
    ids = shard["id"].to_numpy()
    unit_vectors = to_normalized_matrix(shard["vector"])
    rows = np.arange(len(shard))
    encoded_queries = zip(
        queries["id"].to_numpy(),
        to_normalized_matrix(queries["vector"]),
        unpack_permutations(queries),
    )
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query_vector, permutation in encoded_queries:
        # Rows are sorted by id, so ties go to the lower id.
        order = np.sort(index.footrule(permutation) << 32 | rows) & 0xFFFFFFFF
        top_rows, scores = _rerank(
            unit_vectors, query_vector, order[ids[order] != query_id], count, first_look
        )
        results.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank(
    unit_vectors: np.ndarray,
    query_vector: np.ndarray,
    candidates: np.ndarray,
    count: int,
    first_look: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top rows and cosine scores, stopping once a candidate batch changes nothing."""
    top_rows = candidates[:0]
    scores = np.zeros(0)
    start = 0
    stop = first_look
    while start < len(candidates):
        batch = candidates[start:stop]
        # Unlike a matrix product, this gives equal vectors equal scores regardless of row position.
        scores = np.append(scores, (unit_vectors[batch] * query_vector).sum(axis=1))
        prev_count = len(top_rows)
        top_rows = np.append(top_rows, batch)
        top_indices = np.lexsort((top_rows, -scores))[:count]
        top_rows = top_rows[top_indices]
        scores = scores[top_indices]
        if (top_indices < prev_count).all():
            break
        start, stop = stop, 2 * stop
    return top_rows, scores
