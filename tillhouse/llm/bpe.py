"""Byte-level BPE encoding and decoding, with a hierarchical-bitmap priority queue of merge ranks.

The symbols of a pre-token form a linked list. Each adjacent pair that forms a token is queued by
position in the bucket for that token's rank, and find-first-set on a tree of bitmaps locates the
lowest non-empty bucket. Entries invalidated by other merges are skipped when their bucket is
popped. No step rescans a pre-token, so the cost per byte is independent of its length.

Pre-tokens are independent, so those in a batch share one queue and a whole bucket is merged in one
vectorized operation. No shuffle is required.
"""

import base64
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.tokens import BATCH_BYTES, ID_TYPE, CachedWordEncoder

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BYTES = 2**21


class RankQueue:
    """Bucket queue of positions keyed by rank, with a 64-ary bitmap tree of non-empty buckets."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * ((num_ranks + 63) >> 6)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) >> 6))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        offsets = arrays.find_run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._buckets:
                self._buckets[rank], bit = [], rank
                for level in self._levels:
                    level[bit >> 6] |= 1 << (bit & 63)
                    bit >>= 6
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        bit = rank
        for level in self._levels:
            level[bit >> 6] ^= 1 << (bit & 63)
            bit >>= 6
            if level[bit]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        # Sentinel for both an empty position and a pair that is not in the vocabulary.
        self._none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens_by_rank.get, range(self._none)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ranks = zip(*merges, (2**63 - 1, self._none))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ranks, np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            fields = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Nulls are treated as empty texts."""
        pretokenize = regex.compile(self.pattern).findall
        chunks = [pa.array([], pa.binary())]
        for row_slice in arrays.slice_by_size(arrays.byte_lengths(texts), _MERGE_BYTES):
            split_texts = [
                pretokenize(text or "") for text in texts[row_slice].to_pylist()
            ]
            row_offsets = arrays.lengths_to_offsets(
                np.array([len(row) for row in split_texts])
            )
            pretokens = pa.array(
                chain.from_iterable(split_texts), pa.binary()
            ).dictionary_encode()
            del split_texts
            ids, id_offsets = arrays.unpack_binary(
                self._merge(pretokens.dictionary).take(pretokens.indices)
            )
            chunks.append(arrays.pack_binary(ids, id_offsets[row_offsets]))
        return pa.concat_arrays(chunks)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row's token ids to bytes. Out-of-vocabulary ids are an error."""
        values, id_offsets = arrays.unpack_binary(ids, ID_TYPE)
        data, token_offsets = arrays.unpack_binary(self._tokens.take(values))
        return arrays.pack_binary(data, token_offsets[id_offsets])

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        data, offsets = arrays.unpack_binary(pretokens)
        sentinel, end = self._none, len(data)
        symbols = np.append(self._byte_ids[data], np.int32(sentinel))
        prev_pos = np.arange(-1, end, dtype=np.int32)
        next_pos = np.minimum(prev_pos + 2, end)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = end

        # Emit a pre-token directly if it is in the vocabulary, even if no merges produce it.
        token_ids = pc.index_in(pretokens, self._tokens).fill_null(sentinel).to_numpy()
        in_vocab = np.flatnonzero(token_ids != sentinel)
        symbols[arrays.expand_ranges(offsets[in_vocab], np.diff(offsets)[in_vocab])] = (
            sentinel
        )
        symbols[offsets[in_vocab]] = token_ids[in_vocab]

        queue = RankQueue(sentinel)
        queued_ranks = np.full(end + 1, sentinel, np.int32)

        def enqueue_pairs(positions: np.ndarray) -> None:
            ranks = self._rank_of(symbols[positions], symbols[next_pos[positions]])
            queued_ranks[positions] = ranks
            queue.push(ranks[ranks != sentinel], positions[ranks != sentinel])

        enqueue_pairs(np.arange(end, dtype=np.int32))
        while queue:
            rank, left = queue.pop()
            left = left[queued_ranks[left] == rank]
            if len(left) > 1:
                candidates = np.sort(left)
                left = _drop_overlapping_pairs(candidates, next_pos)
                num_merges = self._count_due(rank, left, symbols, prev_pos, next_pos)
                if num_merges < len(left):
                    enqueue_pairs(candidates[candidates >= left[num_merges]])
                    left = left[:num_merges]
            if len(left):
                right = next_pos[left]
                symbols[left] = rank
                symbols[right] = queued_ranks[right] = sentinel
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[right]] = left
                predecessors = prev_pos[left]
                predecessors[1:][predecessors[1:] == left[:-1]] = end
                enqueue_pairs(np.concatenate([left, predecessors]))

        remaining = np.flatnonzero(symbols != sentinel)
        return arrays.pack_binary(
            symbols[remaining].astype(ID_TYPE), np.searchsorted(remaining, offsets)
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self._none
        )

    def _count_due(
        self,
        rank: int,
        left: np.ndarray,
        symbols: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
    ) -> int:
        """Count a bucket's merges up to and including the first that creates a lower-rank pair."""
        successors = next_pos[next_pos[left]]
        prev_symbols = symbols[prev_pos[left]]
        prev_symbols[1:][successors[:-1] == left[1:]] = rank
        new_ranks = np.minimum(
            self._rank_of(prev_symbols, rank), self._rank_of(rank, symbols[successors])
        )
        lower_rank_indices = np.flatnonzero(new_ranks < rank)
        return lower_rank_indices[0] + 1 if len(lower_rank_indices) else len(left)


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, leftmost first."""
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left[(indices - run_starts) % 2 == 0]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

    Null and empty texts produce no tokens, and equal pairs merge left to right. Null document ids
    and duplicate rows pass through, other columns are ignored, and empty input gives empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_word_cache = vocabulary.pattern == SPLIT_PATTERN
        encoder = (
            CachedWordEncoder(vocabulary.encode)
            if use_word_cache
            else vocabulary.encode
        )
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            )

    texts = select_id_and_text(docs, id_column, text_column)
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` bytes per row. Null ids decode to empty bytes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids", _MERGE_BYTES):
            yield batch.append_column("decoded", vocabulary.decode(batch["ids"]))

    schema = "doc_id bigint, ids binary, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)
