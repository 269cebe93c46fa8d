"""Tests that clustering by partition column preserves duplicate rows with low shuffle volume."""

import random
from datetime import date

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_bytes
from tillhouse.entities import REVENUE
from tillhouse.operators import bundles
from tillhouse.operators.bags import COPIES_PER_CHUNK
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.sync import sync


@pytest.mark.parametrize("cell_bytes", [1, 5_000])
def test_clustering_preserves_duplicates_and_signed_zeros(
    frame, monkeypatch, cell_bytes
):
    monkeypatch.setattr(bundles, "CELL_BYTES", cell_bytes)
    amounts = [0.0, -0.0, float("nan"), None, 1.5]
    ids = [None, "", *(f"R{n % 20}" for n in range(30))]
    rows = [
        (id_, kind, amount)
        for id_ in ids
        for kind in ("é", "", None)
        for amount in amounts
    ]
    df = frame(
        rows, {"id": "string", "kind": "string", "amount": "double"}
    ).repartition(3)
    clustered_df = bundles.cluster_by_column(df, "kind")
    assert clustered_df.dtypes == df.dtypes
    assert sorted(repr(tuple(row)) for row in clustered_df.collect()) == sorted(
        map(repr, rows)
    )


def test_clustering_preserves_duplicates_spanning_multiple_chunks(spark):
    num_copies = 2 * COPIES_PER_CHUNK + 1
    df = spark.range(num_copies).selectExpr("'R1' AS id", "'hot' AS kind")
    counts_df = bundles.cluster_by_column(df, "kind").groupBy("id", "kind").count()
    assert_same_rows(counts_df, [("R1", "hot", num_copies)])


def test_revenue_merge_stays_within_shuffle_budget(spark, folder, warehouse):
    # These revenue records are synthetic.
    randrange = random.Random(1).randrange
    day = date(2024, 1, 1)
    rows = [
        (f"R{n:06d}", f"ST{randrange(8)}", f"{randrange(4)}.25", day, "North")
        for n in range(30_000)
    ]
    folder.add_raw(REVENUE, rows)
    folder.add_changes(REVENUE, [(1, "DELETE", False, row) for row in rows[:30]])
    inputs = Inputs(spark, folder.path)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: sync(warehouse, inputs, [REVENUE], once=True)
    )
    assert_same_rows(
        warehouse.final(REVENUE).read(), by_hand.merge_folder_changes(REVENUE, folder)
    )
    assert shuffle_bytes / len(rows) < 18
