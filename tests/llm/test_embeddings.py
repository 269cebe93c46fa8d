"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import reference_components, normalize_rows
from tillhouse.llm import queries
from tillhouse.llm.embedding_duplicates import embedding_components
from tillhouse.llm.multi_index import MultiIndex
from tillhouse.llm.neighbours import InvertedIndex, PermutationIndex

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [-np.inf, 1.0],
]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    directions = rng.standard_normal(vectors.shape)
    directions = normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * directions


def test_cells_are_probed_nearest_first_within_distance_margin():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((200, 9)))
    index = replace(MultiIndex.fit(vectors, 7, 0.93, 0.9), reach=0.8)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells, offsets = index.visits(vectors)
    for vector, probed in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert list(probed) == list(
            distances.argsort()[: sum(distances <= distances.min() + 0.8)]
        )


def test_pairs_at_similarity_threshold_meet_target_recall(embeddings):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals[:800], 0.9301, rng),
            rotate_vectors(originals[800:], 0.9299, rng),
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    duplicates = embedding_components(embeddings(rows)).filter("NOT kept").collect()
    assert all(
        row.vec_id - 1000 == row.component_id < 800 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.98 * 800


def test_near_duplicate_query_links_only_vectors_with_same_label(
    spark, embeddings, tmp_path
):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.1], 0),
        (3, [1.0, 0.0], 1),
        (4, [0.0, 1.0], 0),
    ]
    embeddings(rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.find_embedding_near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_link_counts_are_exact_for_dense_clusters_duplicates_and_chains(embeddings):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((150, 24)))
    chain = [[np.cos(step / 4), np.sin(step / 4), *[0] * 22] for step in range(9)]
    dense_cluster, border_points = (
        rotate_vectors(originals[[0] * n], cosine, rng)
        for n, cosine in ((260, 0.995), (40, 0.95))
    )
    vectors = np.vstack(
        [
            originals,
            dense_cluster,
            border_points,
            dense_cluster[:20],
            originals[[1] * 30],
            chain,
        ]
    )
    labels = np.append(rng.integers(2, size=len(vectors) - 9), [0] * 9)
    ids = rng.permutation(len(vectors)) - 7
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, n, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]
    df = embeddings(list(zip(ids.tolist(), vectors.tolist(), labels.tolist())))
    assert sorted(embedding_components(df, recall=1, tile_rows=48).collect()) == sorted(
        expected
    )


def test_invalid_and_incomparable_vectors_have_no_links(embeddings):
    singletons = [
        *((vector, 0) for vector in INVALID_VECTORS * 2),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0, 0.0], 0),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    rows += [
        (50, [1.0, 2.0], 0),
        (50, [1.0, 2.0], 0),
        (51, [1e30, 2e30], 0),
        (None, [1.0, 2.0], 0),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        (50, 1, 50, True),
        (51, 1, 50, False),
    ]
    assert sorted(embedding_components(embeddings(rows)).collect()) == expected


def test_empty_input_returns_no_rows(embeddings):
    assert embedding_components(embeddings([])).collect() == []
    index = PermutationIndex.build(embeddings([]))
    assert index.search(embeddings([(1, [1.0], 0)])).collect() == []


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(3)
    query, *rankings = [rng.permutation(12)[:5].tolist() for _ in range(30)]

    def get_rank(ranking: list[int], pivot: int) -> int:
        return ranking.index(pivot) if pivot in ranking else 5

    expected = [
        sum(abs(get_rank(query, p) - get_rank(ranking, p)) for p in range(12))
        for ranking in rankings
    ]
    assert (
        InvertedIndex(np.array(rankings), 12).footrule(np.array(query)).tolist()
        == expected
    )


def compute_recall(neighbours_df, vectors) -> float:
    unit_vectors = normalize_rows(vectors)
    neighbours_by_query = defaultdict(list)
    hits = []
    for row in sorted(neighbours_df.collect()):
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    assert list(neighbours_by_query) == list(range(0, len(unit_vectors), 50))
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == 5
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[:6]
            if vec_id != query_id
        ]
        hits += [vec_id in exact_ids for _, vec_id in neighbours]
    return np.mean(hits)


def test_recall_on_random_vectors_with_dense_cluster(embeddings):
    rng = np.random.default_rng(4)
    random_vectors = normalize_rows(rng.standard_normal((8000, 64)))
    vectors = rng.permutation(
        np.vstack(
            [random_vectors, rotate_vectors(random_vectors[[0] * 4000], 0.995, rng)]
        )
    )
    df = embeddings(
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    )
    neighbours_df = PermutationIndex.build(df).search(df.filter("vec_id % 50 = 0"))
    assert compute_recall(neighbours_df, vectors) >= 0.95


def test_reported_index_recall_matches_reference(embeddings):
    vectors = np.random.default_rng(5).standard_normal((1000, 32))
    df = embeddings(
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    )
    coarse_index = PermutationIndex.build(df, pivots=16, depth=4)
    query_df = df.filter("vec_id % 50 = 0")
    expected = compute_recall(coarse_index.search(query_df, first_look=5), vectors)
    assert expected < 1 and coarse_index.recall(
        query_df, first_look=5
    ) == pytest.approx(expected)
    assert coarse_index.recall(embeddings([])) == 1


def test_nearest_neighbour_query_meets_target_recall(spark, sample):
    rows = sorted(queries.read_table(spark, sample.path, "embeddings").collect())
    neighbours_df = queries.find_nearest_neighbours(spark, sample.path)
    assert compute_recall(neighbours_df, [row.embedding for row in rows]) >= 0.95


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(embeddings):
    valid_rows = [
        (3, [2.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_rows = [
        *enumerate(INVALID_VECTORS, 10),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
    ]
    df = embeddings(
        [(vec_id, vector, None) for vec_id, vector in valid_rows + invalid_rows]
    )
    neighbours_df = PermutationIndex.build(df).search(
        df.filter("vec_id = 2 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (2, 1, 1, 1.0),
        (2, 2, 3, 1.0),
        (2, 3, 4, -1.0),
    ]
