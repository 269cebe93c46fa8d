"""Tests for the generic operators against brute-force implementations on adversarial inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillhouse.entities import EXPENSE, REVENUE
from tillhouse.operators import merging
from tillhouse.operators.bags import diff_snapshots, expand_copies
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import look_up, with_keys, without_keys
from tillhouse.operators.timelines import add_next_marked_time
from tillhouse.plans.reports import derive_expense_caps

ACTIONS = ["INSERT", "DELETE"]
SNAPSHOT_COLUMNS = {"id": "string", "amount": "bigint"}
SNAPSHOTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]))
)


def test_null_join_keys_never_match(frame):
    df = frame([("a", 1), ("b", 2), (None, 3), ("", 4)], SNAPSHOT_COLUMNS)
    lookup_df = frame([("a", "x"), (None, "y")], {"id": "string", "detail": "string"})
    assert_same_rows(with_keys(df, lookup_df.union(lookup_df), ["id"]), [("a", 1)])
    assert_same_rows(
        without_keys(df, lookup_df, ["id"]), [("b", 2), (None, 3), ("", 4)]
    )
    assert_same_rows(
        look_up(df, lookup_df, ["id"]),
        [("a", 1, "x"), ("b", 2, None), (None, 3, None), ("", 4, None)],
    )


def test_expands_copies_across_chunk_boundaries(frame):
    counts = [1, 2, 3, 4, 6, 7, 100]
    counts_df = frame([(n, n) for n in counts], {"id": "bigint", "copies": "bigint"})
    assert_same_rows(
        expand_copies(counts_df, chunk_size=3), [(n,) for n in counts for _ in range(n)]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(old=SNAPSHOTS, new=SNAPSHOTS)
def test_snapshot_diff_matches_multiset_difference(frame, old, new):
    inserted = Counter(new) - Counter(old)
    deleted = Counter(old) - Counter(new)
    updated_keys = ({row[0] for row in inserted} & {row[0] for row in deleted}) - {None}
    expected = [(*row, "INSERT", row[0] in updated_keys) for row in inserted.elements()]
    expected += [(*row, "DELETE", row[0] in updated_keys) for row in deleted.elements()]
    assert_same_rows(
        diff_snapshots(
            frame(old, SNAPSHOT_COLUMNS), frame(new, SNAPSHOT_COLUMNS), ["id"]
        ),
        expected,
    )


REVENUE_IMAGES = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["S1", "S2", None]),
    st.sampled_from(["1", "20000", "30000", "junk"]),
    st.sampled_from([date(2025, 1, 1), date(2025, 1, 2), None]),
    st.none(),
)
REVENUE_CHANGES = st.lists(
    st.tuples(
        st.integers(1, 3), st.sampled_from(ACTIONS), st.booleans(), REVENUE_IMAGES
    ),
    min_size=2,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(raw=st.lists(REVENUE_IMAGES), earlier=REVENUE_CHANGES, fresh=REVENUE_CHANGES)
def test_single_pass_merge_matches_sequential_change_set_merges(
    frame, raw, earlier, fresh
):
    rows = [(*row_image, *metadata) for *metadata, row_image in earlier + fresh]
    changes_df = frame(rows, {**REVENUE.raw_columns, **merging.CHANGE_METADATA_COLUMNS})
    seed_df = merging.as_seed(REVENUE.final_rows(frame(raw, REVENUE.raw_columns)))
    merged_df = merging.merge_history(
        REVENUE, seed_df.unionByName(merging.clean_changes(REVENUE, changes_df))
    )
    assert_same_rows(
        merged_df, by_hand.merge_change_sets(REVENUE, raw, earlier + fresh)
    )


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    path = list(range(1000))
    star = list(range(1000, 1500))
    cycle = list(range(2000, 2005))
    random.Random(3).shuffle(path)
    edges = [*zip(path, path[1:]), *zip(cycle, cycle[1:] + cycle), (9999, 9999)]
    edges += [(star[250], leaf) for leaf in star]
    assignments = connected_components(
        frame(edges, {"node": "bigint", "other": "bigint"})
    ).collect()
    nodes_by_component = {}
    for node, component in sorted(assignments):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [sorted(path), star, cycle]


def test_finds_next_marked_time_within_and_across_hours(frame):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 12)
    events = [
        (key, start + timedelta(minutes=minute), key != "never" and rng.random() < 0.1)
        for key in ("a", "b", "never")
        for minute in rng.sample(range(3000), 200)
    ]
    expected = [
        (
            key,
            ts,
            is_marked,
            min((t for k, t, m in events if k == key and m and t >= ts), default=None),
        )
        for key, ts, is_marked in events
    ]
    df = frame(events, {"key": "string", "at": "timestamp_ntz", "marked": "boolean"})
    assert_same_rows(add_next_marked_time(df, "key", "at", "marked", "next"), expected)


def reference_sigma_clip(values: list[int]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("buckets", [16, 2**18])
def test_sigma_clip_is_exact_regardless_of_bucket_count(frame, buckets):
    rng = random.Random(2)
    groups = {
        "equal": [7] * 5,
        "exactly on the limit": [0] * 9 + [10],
        "just past the limit": [0] * 10 + [10],
        "both tails": [rng.randint(-50, 50) for _ in range(200)]
        + [-(4**n) for n in range(8)],
        "skewed": [int(rng.lognormvariate(5, 1)) for _ in range(300)],
        "extremes": [-(2**63), 2**63 - 1] + [2**62 + n for n in range(30)],
    }
    rows = [(label, value) for label, values in groups.items() for value in values]
    result_df = sigma_clip(
        frame(rows, {"label": "string", "value": "bigint"}), buckets=buckets
    )
    assert_same_rows(
        result_df,
        [(label, *reference_sigma_clip(values)) for label, values in groups.items()],
    )


def test_expense_caps_match_sigma_clipping_per_category(spark, data):
    amounts = {}
    for _, _, category, amount, _, _ in data.raw(EXPENSE):
        if category is not None and amount is not None:
            amounts.setdefault(category, []).append(amount)
    stats = [
        (category, *reference_sigma_clip(values))
        for category, values in amounts.items()
    ]
    expected = [(*row, mean, mean + 3 * stddev) for *row, mean, stddev in stats]
    assert_same_rows(derive_expense_caps(spark, data.path), expected)
