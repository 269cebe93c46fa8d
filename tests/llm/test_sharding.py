"""Tests that shard assignment is balanced, mostly stable when shards change, and shuffle-free."""

from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    build_slot_table,
    plan_shards,
    write_shards,
)

SHARDS = [f"shard-{number}" for number in range(20)]


def assign_slots_to_shards(shards: list[str]) -> list[str]:
    return [shards[shard_index] for shard_index in build_slot_table(shards, 10_007)]


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    assert set(Counter(assign_slots_to_shards(SHARDS)).values()) == {500, 501}
    assert assign_slots_to_shards(SHARDS[::-1]) == assign_slots_to_shards(SHARDS)


def test_removing_shard_reassigns_few_other_slots():
    pairs = zip(assign_slots_to_shards(SHARDS), assign_slots_to_shards(SHARDS[1:]))
    assert sum(SHARDS[0] != before != after for before, after in pairs) < 0.02 * 10_007


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (["a", "a"], 7), (["a"], 9), (SHARDS, 7)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_shards_by_slot_without_python_udfs_or_shuffle(documents, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(50, "twice")] * 2]
    sharded_df = assign_shards(documents(rows), SHARDS, slots=10_007)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    shard_by_slot = assign_slots_to_shards(SHARDS)
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert all(row.shard == shard_by_slot[row.slot] for row in written_rows)
    assert len({row.slot for row in written_rows if row.doc_id == 50}) == 1


def test_empty_input_returns_no_rows(documents, tmp_path):
    docs = documents([])
    sharded_df = assign_shards(docs, plan_shards(docs))
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_query_distributes_all_documents_evenly(spark, larger_sample):
    rows = queries.write_document_shards(spark, larger_sample.path).collect()
    docs = queries.read_table(spark, larger_sample.path, "documents").collect()
    assert sorted((row.doc_id, row.n_bytes) for row in rows) == sorted(
        (doc[0], len(doc[1].encode())) for doc in docs
    )
    assert max(Counter(row.shard for row in rows).values()) < 2 * len(rows) / 64
