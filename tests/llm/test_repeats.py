"""Tests for repeated passage detection against a brute-force count of sliding byte windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text
from tillhouse.llm import queries
from tillhouse.llm.repeats import remove_byte_spans, mark_repeated_spans, remove_spans
from tillhouse.llm.suffix_sort import suffix_ranks


def reference_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [text[i : i + length] for i in range(len(text) - length + 1)]
        for text in encoded_texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    spans_by_doc = []
    for windows in windows_by_doc:
        spans = []
        for offset in (i for i, window in enumerate(windows) if counts[window] > 1):
            start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
            spans.append((start, offset + length))
        spans_by_doc.append(spans)
    return spans_by_doc


def assert_spans_match_reference(
    documents, rows: list[tuple], length: int, **options
) -> None:
    docs = documents(rows)
    marked_df = mark_repeated_spans(docs, length, **options)
    assert marked_df.columns == [*docs.columns, "repeated_spans"]
    actual = [
        (row.doc_id, row.text, *map(tuple, row.repeated_spans))
        for row in marked_df.collect()
    ]
    expected = reference_spans([text for _, text in rows], length)
    assert Counter(actual) == Counter(
        (*row, *spans) for row, spans in zip(rows, expected)
    )


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([b"a" * 23, b"ab" * 9, b"\x00", b"\xff", b"b"]), max_size=30
    ),
    length=st.sampled_from([1, 7, 8, 16, 17, 45]),
    bucket_count=st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(parts, length, bucket_count):
    text = b"".join(parts) + b"a" * length
    starts = np.arange(len(text) - length + 1)
    keys = [
        (start % bucket_count, text[start : start + length])
        for start in starts.tolist()
    ]
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), starts, starts % bucket_count, length
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def test_spans_match_reference_for_duplicates_shared_passages_and_edge_cases(documents):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 40_000)
    min_length_passage = "".join(map(chr, range(200, 300)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 50)} {passage} {generate_text(-seed - 99, seed)}"
            for seed in range(10, 16)
        ),
        *(
            generate_text(3, 300),
            generate_text(3, 300),
            replace_words(generate_text(3, 300), 20, 150, 170),
        ),
        *(
            long_text,
            long_text[60_000:70_000],
            f"{generate_text(4, 60)}|{generate_text(5, 9)}|{generate_text(4, 60)}",
        ),
        *(
            f"<{min_length_passage}>",
            f"[{min_length_passage}]",
            f"1{generate_text(6, 99)[:199]}1",
            f"2{generate_text(6, 99)[:199]}2",
        ),
        *(
            generate_text(7, 99)[:150],
            generate_text(7, 99)[150:300],
            generate_text(7, 99)[:300],
            "short",
            "short",
        ),
    ]
    edge_case_id_rows = [
        (None, generate_text(8, 60) + passage),
        *[(90, generate_text(9, 60))] * 2,
        (90, generate_text(20, 60)),
    ]
    assert_spans_match_reference(
        documents, [*enumerate(texts), *edge_case_id_rows], 200
    )


@pytest.mark.parametrize("length", [5, 200])
def test_splitting_skewed_anchors_preserves_spans(documents, length):
    rng = random.Random(length)
    passage = generate_text(1, 45)

    def generate_noise() -> str:
        return "".join(rng.choices("xyzw", k=rng.randint(0, 120 if length > 5 else 9)))

    texts = [
        generate_noise() + passage[rng.randint(0, 60) :] + generate_noise()
        for _ in range(60)
    ]
    assert_spans_match_reference(documents, list(enumerate(texts)), length, crowd=2)


def test_empty_input_returns_no_rows(documents):
    assert mark_repeated_spans(documents([])).collect() == []


def test_remove_spans_drops_partially_covered_multibyte_characters(documents):
    spans = array(struct(lit(2).alias("start"), lit(5).alias("stop")))
    text = col("text")
    cleaned_columns = remove_byte_spans(text, spans), remove_spans(text, spans)
    actual = documents(["aébüc"]).select(*cleaned_columns).first()
    assert actual == (b"a\xc3\xbcc", "ac")


def test_query_reports_removal_stats_and_remaining_content_hash(spark, sample):
    docs = queries.read_table(spark, sample.path, "documents").collect()
    expected = []
    for doc, spans in zip(docs, reference_spans([doc.text for doc in docs], 200)):
        content = doc.text.encode()
        remaining_bytes = bytearray(content)
        for start, stop in reversed(spans):
            del remaining_bytes[start:stop]
        stats = len(content), len(content) - len(remaining_bytes), len(spans)
        expected.append(
            (doc.doc_id, *stats, hashlib.sha256(remaining_bytes).hexdigest())
        )
    assert sorted(queries.repeated_passages(spark, sample.path).collect()) == sorted(
        expected
    )
