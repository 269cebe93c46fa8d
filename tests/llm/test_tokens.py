"""Test that encoding matches the tokenizer libraries and each token is packed exactly once."""

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tillhouse.llm import bpe, queries
from tillhouse.llm.packing import OpenWindows, Piece, assemble_sequences, pack_documents
from tillhouse.llm.tokens import (
    LibraryEncoder,
    CachedWordEncoder,
    resolve_tokenizer_path,
)

RANK_FILE = resolve_tokenizer_path(queries.RANK_FILE)
TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER_FILE)
EDGE_CASE_TEXT_LISTS = st.lists(
    st.text(" \n\t'sdlrev.1aé  \x1ć日🙂", max_size=24), min_size=1, max_size=8
)


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_huggingface_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def listed(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, Path(RANK_FILE).read_bytes().splitlines())
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return CachedWordEncoder(vocabulary.encode), LibraryEncoder(TOKENIZER).start()


def test_rank_queue_pops_buckets_in_ascending_order():
    queue = bpe.RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 63, 64])
    queue.push(ranks, np.arange(6))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [2]), (63, [4]), (64, [1, 5]), (4096, [3]), (299_999, [0])]


@settings(max_examples=150, deadline=None)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_per_word_encoding_matches_tiktoken(encoders, expected_ids, texts):
    for encode in encoders:
        assert list(map(listed, encode(pa.array(texts)).to_pylist())) == list(
            map(expected_ids, texts)
        )


@pytest.mark.parametrize("seed", range(8))
def test_bpe_with_shuffled_ranks_matches_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    actual = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert list(map(listed, actual)) == list(map(make_tiktoken_encoder(ranks), texts))


def test_million_byte_pre_token_round_trips(vocabulary):
    texts = pa.array([generate_text(1, 200_000).replace(" ", "")])
    assert vocabulary.decode(vocabulary.encode(texts)).cast(pa.string()) == texts


def test_edge_case_rows_round_trip(documents, vocabulary, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    actual = bpe.decode(bpe.encode(documents(rows), vocabulary), vocabulary).collect()
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert [
        (doc_id, listed(ids), decoded) for doc_id, ids, decoded in actual
    ] == expected
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).collect() == []


def test_round_trip_query_returns_expected_digests(spark, sample, expected_ids):
    expected = []
    for doc_id, text, *_ in queries.read_table(
        spark, sample.path, "documents"
    ).collect():
        ids = np.array(expected_ids(text), "<u4")
        digests = [hashlib.sha256(value).hexdigest() for value in (ids, text.encode())]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample.path).collect()) == sorted(
        expected
    )


def test_non_byte_level_tokenizer_encodes_whole_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[:9]
    actual = LibraryEncoder(path).start()(pa.array(texts)).to_pylist()
    assert list(map(listed, actual)) == list(map(make_huggingface_encoder(path), texts))


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


def make_pieces(lengths) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def test_packing_uses_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(length=10, most_open=2, most_padding=10)
    assert get_piece_lengths(windows.fill(make_pieces([5, 7, 2, 6, 4]))) == [
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(windows.leftovers()) == [[5]]


@settings(deadline=None)
@given(lengths=st.lists(st.integers(1, 70), max_size=60), most_open=st.integers(1, 6))
def test_windows_keep_all_tokens_and_only_last_may_exceed_max_padding(
    lengths, most_open
):
    windows = OpenWindows(length=32, most_open=most_open, most_padding=2)
    closed = list(windows.fill(make_pieces(lengths)))
    assert len(windows.leftovers()) <= most_open
    closed += windows.drain()
    assert all(30 <= sum(window) <= 32 for window in get_piece_lengths(closed)[:-1])
    positions = [
        (p.doc_id, p.start + n)
        for window in closed
        for p in window
        for n in range(p.length)
    ]
    assert sorted(positions) == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def assert_contiguous(pieces, max_length: int) -> list[int]:
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= max_length
    return list(token_counts.values())


def test_packed_pieces_reconstruct_documents(documents):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 5 + seed) for seed in range(90))]
    packed_df = pack_documents(
        documents(texts), TOKENIZER, length=256, open_windows=4, most_padding=3
    )
    pieces = packed_df.collect()
    ids_by_doc = defaultdict(list)
    encode = make_huggingface_encoder(TOKENIZER)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += listed(piece.ids)
    assert ids_by_doc == {
        doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert sorted(assert_contiguous(pieces, 256))[1] >= 253

    sequences = {
        row.sequence_id: listed(row.ids)
        for row in assemble_sequences(packed_df, 256).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][piece.offset :][: piece.length] == listed(
            piece.ids
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (3, [[1, 1, 1, 9, 9, 9]]), (4, [[1] * 4])]
)
def test_packing_keeps_duplicates_and_skips_padding_for_power_of_two(
    documents, rows, expected
):
    packed_df = pack_documents(documents([(None, None)] * rows), TOKENIZER, length=6)
    sequences = assemble_sequences(packed_df, 6, pad_id=9).collect()
    assert [listed(row.ids) for row in sequences] == expected


def test_packing_query_keeps_padding_under_one_percent(spark, larger_sample):
    docs_df = queries.read_table(spark, larger_sample.path, "documents")
    encode = make_huggingface_encoder(TOKENIZER)
    ids = {
        doc.doc_id: np.array([*encode(doc.text), 1], "<u4") for doc in docs_df.collect()
    }
    pieces = queries.pack_sequences(spark, larger_sample.path).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    token_counts = assert_contiguous(pieces, 2048)
    assert (
        sum(token_counts)
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(token_counts)
    )
