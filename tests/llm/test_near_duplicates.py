"""Tests for near-duplicate clustering against an all-pairs comparison of shingle multisets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_words,
    reference_components,
    generate_text,
)
from tillhouse.llm import bag_minhash, queries
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_clusters(texts: dict[int, str | None]) -> list[tuple]:
    bags = {
        doc_id: bag for doc_id, text in texts.items() if (bag := count_shingles(text))
    }
    candidate_pairs = [
        (a, b)
        for a, b in combinations(bags, 2)
        if not bags[a].keys().isdisjoint(bags[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    return sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_components(texts, edges).items()
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1, "b": 1}, {"a": 1, "c": 1}),
        ({"a": 5}, {"a": 7}),
        ({"a": 3, "b": 900, "c": 1}, {"a": 40, "b": 600, "d": 17}),
        (
            {f"w{n}": 1 + n % 3 for n in range(400)},
            {f"w{n}": 2 for n in range(50, 450)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    one, other, num_hashes = Counter(one), Counter(other), 8000
    texts = pa.array([" ".join(bag.elements()) for bag in (one, other)])
    signature_a, signature_b = bag_minhash.compute_signatures(
        *bag_minhash.build_shingle_bags(texts, 1), num_hashes
    )
    expected = (one & other).total() / (one | other).total()
    assert np.mean(signature_a == signature_b) == pytest.approx(
        expected, abs=2 / num_hashes**0.5
    )


def test_signatures_are_independent_of_batching():
    def compute_minhash(texts: list) -> np.ndarray:
        return bag_minhash.compute_signatures(
            *bag_minhash.build_shingle_bags(pa.array(texts, pa.string()), 5), 60
        )

    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300)]
    assert np.array_equal(
        compute_minhash(texts), np.vstack([compute_minhash([text]) for text in texts])
    )


def test_clusters_match_all_pairs_reference(documents):
    rng = random.Random(0)
    base = generate_text(1, 104)
    passage = generate_text(2, 80)
    chain = generate_text(3, 64)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_words(
                base, *rng.sample(range(104), rng.randint(0, 4)), word=f"v{n % 9}"
            )
            for n in range(60)
        ),
        *(
            f"{passage} {generate_text(seed, rng.randint(4, 40))}"
            for seed in range(100, 140)
        ),
        *(replace_words(chain, *range(4, 4 + 6 * steps, 6)) for steps in range(9)),
        *(
            generate_text(4, 44),
            generate_text(4, 54),
            generate_text(5, 44),
            generate_text(5, 55),
        ),
        *("ab " * 8_000, "ab " * 4_000, "Few  words", "few words\n"),
        *(generate_text(6, 30_000), generate_text(6, 29_000)),
    ]
    rng.shuffle(texts)
    texts_by_id = {i * 3 - 50: text for i, text in enumerate(texts)}
    clusters_df = cluster_near_duplicates(
        documents(list(texts_by_id.items())), SimilarityConfig(tile_shingles=400)
    )
    assert sorted(clusters_df.collect()) == reference_clusters(texts_by_id)


def test_finds_pair_when_bucket_representative_matches_neither(documents):
    # With one hash, all three texts very likely share an LSH bucket, represented by the shortest.
    prefix = generate_text(1, 400)
    texts = [
        prefix,
        f"{prefix} {generate_text(2, 30)}",
        f"{prefix} {generate_text(2, 31)}",
    ]
    clusters_df = cluster_near_duplicates(
        documents(texts), SimilarityConfig(0.98, bands=1, band_slots=1)
    )
    assert sorted(clusters_df.collect()) == [(0, 0, True), (1, 1, True), (2, 1, False)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(documents):
    text = generate_text(1, 80)
    rows = [
        (2, replace_words(text, 9)),
        (1, text),
        (1, text),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = documents(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, None]
    )


def test_deduplication_skips_window_when_ids_are_unique(documents):
    deduped_df = drop_near_duplicates(
        documents(["same words", "same words", "other words", None])
    )
    assert "Window" not in str(deduped_df._jdf.queryExecution())
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]


def test_remaining_columns_break_ties_for_same_id_and_text(documents):
    rows = [(1, "one", "b"), (1, "one", "a"), (2, None, "a"), (2, None, "b")]
    deduped_df = drop_near_duplicates(
        documents(rows, {**DOCUMENT_COLUMNS, "source": "string"})
    )
    assert sorted(deduped_df.select("doc_id", "text", "source").collect()) == rows[1:3]


def test_empty_input_returns_no_rows(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_query_matches_reference_clusters_on_sample(spark, sample):
    texts = dict(
        queries.read_table(spark, sample.path, "documents")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = queries.find_text_near_duplicates(spark, sample.path)
    assert sorted(clusters_df.collect()) == reference_clusters(texts)
