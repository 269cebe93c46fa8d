"""Two disjoint feature views of a document, each with its own classifier.

The *content* view uses the words and symbols in the text. The *page* view uses only page metadata:
fields such as the source, plus size and layout features.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays, logistic
from tillhouse.llm.characters import (
    LETTER,
    MARK,
    NUMBER,
    SPACE,
    SYMBOL,
    classify_bytes,
    words,
)
from tillhouse.llm.logistic import Sparse

FEATURE_SCHEMA = "tokens binary, measures array<double>"
TAG_BUCKETS = 4096

_TOKEN_BITS = 22
# The content view's maximum vocabulary size, and the minimum G statistic for a token to be
# selected. One token in a million reaches that threshold by chance.
_MOST_TOKENS, _LEAST_EVIDENCE = 8192, 24.0
# Prior odds that a token is a hint (a minority-class indicator), and the assumed fraction of a
# hint's rows that belong to that class.
_HINT_PRIOR, _HINT_PURITY = 1e-4, 0.9
# Tokens above this document frequency have reliable weights of their own and are not used as hints.
_MAX_HINT_ROWS = 50
# Feature values for 0, 1, 2 and 3+ hints. Large steps limit shrinkage from regularisation.
_HINT_STEPS = np.array([0.0, 3.0, 6.0, 9.0])
# Byte and word pseudocounts that smooth the ratios, so very short texts don't become outliers.
_DAMPING_BYTES, _DAMPING_WORDS = 60, 10


def extract_features(texts: pa.Array) -> pa.Array:
    """Extract distinct hashed ``tokens`` and layout features (``measures``) from each full text."""
    data, offsets = arrays.unpack_binary(pc.utf8_lower(texts))
    byte_classes = classify_bytes(data)
    byte_classes[byte_classes == MARK] = LETTER
    starts, ends, token_offsets = words(byte_classes, offsets)
    row_indices = arrays.offsets_to_row_indices(token_offsets)
    token_classes = byte_classes[starts]
    n_rows = len(texts)
    hashes = (arrays.hash_ranges(data, starts, ends) >> (64 - _TOKEN_BITS)).view(
        np.int64
    )
    keys = row_indices << _TOKEN_BITS | hashes

    sorted_keys = np.sort(keys << 1 | (token_classes == LETTER))
    distinct_keys = sorted_keys[arrays.find_run_offsets(sorted_keys >> 1)[:-1]]
    key_rows = distinct_keys >> (_TOKEN_BITS + 1)
    tokens = ((distinct_keys >> 1) & (2**_TOKEN_BITS - 1)).astype(np.int32)

    flat_indices = row_indices * (SYMBOL + 1) + token_classes
    class_bytes = np.bincount(
        flat_indices, ends - starts, n_rows * (SYMBOL + 1)
    ).reshape(n_rows, -1)
    class_bytes[:, SPACE] = np.diff(offsets) - class_bytes.sum(axis=1)
    word_keys = keys[token_classes == LETTER]
    word_count = np.bincount(word_keys >> _TOKEN_BITS, minlength=n_rows)
    repeated_word_rows = word_keys[1:][word_keys[1:] == word_keys[:-1]] >> _TOKEN_BITS
    raw, raw_offsets = arrays.unpack_binary(texts)
    uppercase_count = np.diff(
        np.flatnonzero((raw >= ord("A")) & (raw <= ord("Z"))).searchsorted(raw_offsets)
    )
    newline_count = np.diff(np.flatnonzero(raw == ord("\n")).searchsorted(raw_offsets))

    smoothed_bytes = np.diff(offsets) + _DAMPING_BYTES
    smoothed_words = word_count + _DAMPING_WORDS
    layout_features = [
        np.log(smoothed_bytes),
        np.log(smoothed_bytes / (newline_count + 1)),
        uppercase_count / smoothed_bytes,
        *(
            class_bytes[:, char_class] / smoothed_bytes
            for char_class in (SPACE, NUMBER, SYMBOL)
        ),
        np.log((class_bytes[:, LETTER] + _DAMPING_BYTES) / smoothed_words),
        np.log(np.bincount(key_rows, distinct_keys & 1, n_rows) + _DAMPING_WORDS)
        / np.log(smoothed_words),
        np.bincount(repeated_word_rows, minlength=n_rows) / smoothed_words,
    ]
    fields = [
        arrays.pack_binary(tokens, key_rows.searchsorted(np.arange(n_rows + 1))),
        arrays.pack_matrix(np.column_stack(layout_features)),
    ]
    return pa.StructArray.from_arrays(fields, ["tokens", "measures"])


@dataclass(frozen=True)
class ContentView:
    """Logistic regression on the presence of the most discriminative tokens.

    Many minority-class indicators are too rare for reliable individual weights, so these ``hints``
    are also pooled into one feature. A token count feature controls for length, since long texts
    contain some hints by chance.
    """

    vocabulary: np.ndarray
    hints: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, batch: pa.RecordBatch, labels: np.ndarray) -> "ContentView":
        tokens, doc_freq, pos_freq = _count_tokens(batch, labels)
        candidates = np.flatnonzero(doc_freq > 2)
        g_scores = _g_statistic(
            doc_freq[candidates], pos_freq[candidates], len(labels), labels.sum()
        )
        top_indices = np.argsort(-g_scores, kind="stable")[:_MOST_TOKENS]
        vocabulary = tokens[
            candidates[top_indices[g_scores[top_indices] >= _LEAST_EVIDENCE]]
        ]

        pos_rate = pos_freq.sum() / doc_freq.sum()
        is_rare = doc_freq <= _MAX_HINT_ROWS
        tokens, pos_freq, neg_freq = (
            tokens[is_rare],
            pos_freq[is_rare],
            (doc_freq - pos_freq)[is_rare],
        )
        view = cls(vocabulary, tokens[_is_hint(pos_freq, neg_freq, pos_rate)])
        # Select each row's hints leave-one-out, or label leakage would inflate their weight.
        hint_counts = np.where(
            labels == 1,
            _count_matching_tokens(
                batch, tokens[_is_hint(pos_freq - 1, neg_freq, pos_rate)]
            ),
            _count_matching_tokens(
                batch, tokens[_is_hint(pos_freq, neg_freq - 1, pos_rate)]
            ),
        )
        features = view._matrix(batch, hint_counts)
        return replace(view, weights=logistic.fit(features, labels, penalty=0.5))

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        return self._matrix(batch, _count_matching_tokens(batch, self.hints)).times(
            self.weights
        )

    def _matrix(self, batch: pa.RecordBatch, hint_counts: np.ndarray) -> Sparse:
        tokens, offsets = arrays.unpack_binary(batch["tokens"], np.int32)
        vocab_lookup = np.zeros(2**_TOKEN_BITS, np.int16)
        vocab_lookup[self.vocabulary] = np.arange(1, len(self.vocabulary) + 1)
        matches = np.flatnonzero(vocab_lookup[tokens])
        row_indices = arrays.offsets_to_row_indices(matches.searchsorted(offsets))
        col_indices = vocab_lookup[tokens[matches]] - 1
        pooled = _HINT_STEPS.take(hint_counts, mode="clip"), np.log1p(
            np.diff(offsets) / 100
        )
        return Sparse.of(np.column_stack(pooled)).with_ones(
            len(self.vocabulary), row_indices, col_indices
        )


@dataclass(frozen=True)
class PageView:
    """Logistic regression on standardised layout features and hashed metadata ``tags``."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, batch: pa.RecordBatch, labels: np.ndarray) -> "PageView":
        layout_features = _unpack_layout_features(batch)
        view = cls(layout_features.mean(axis=0), layout_features.std(axis=0) + 0.01)
        return replace(
            view, weights=logistic.fit(view._matrix(batch), labels, penalty=1.0)
        )

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        return self._matrix(batch).times(self.weights)

    def _matrix(self, batch: pa.RecordBatch) -> Sparse:
        scaled = Sparse.of(
            np.clip((_unpack_layout_features(batch) - self.means) / self.spreads, -6, 6)
        )
        tags, offsets = arrays.unpack_lists(batch["tags"])
        return scaled.with_ones(
            TAG_BUCKETS, arrays.offsets_to_row_indices(offsets), tags
        )


def _unpack_layout_features(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.unpack_lists(batch["measures"])[0].reshape(len(batch), -1)


def _count_tokens(batch: pa.RecordBatch, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct tokens with their overall and positive-class document frequencies."""
    tokens, offsets = arrays.unpack_binary(batch["tokens"], np.int32)
    keys = np.sort(tokens << 1 | np.repeat(labels.astype(np.int32), np.diff(offsets)))
    run_offsets = arrays.find_run_offsets(keys >> 1)
    return (
        keys[run_offsets[:-1]] >> 1,
        np.diff(run_offsets),
        np.diff(arrays.lengths_to_offsets(keys & 1)[run_offsets]),
    )


def _count_matching_tokens(
    batch: pa.RecordBatch, query_tokens: np.ndarray
) -> np.ndarray:
    """Count how many of ``query_tokens`` appear in each row."""
    tokens, offsets = arrays.unpack_binary(batch["tokens"], np.int32)
    is_query_token = np.zeros(2**_TOKEN_BITS, bool)
    is_query_token[query_tokens] = True
    return np.diff(np.flatnonzero(is_query_token[tokens]).searchsorted(offsets))


def _is_hint(pos_freq: np.ndarray, neg_freq: np.ndarray, pos_rate: float) -> np.ndarray:
    """Return a mask of the tokens that are likely minority-class indicators.

    ``pos_rate`` is the fraction of all token occurrences that are in positive rows.
    """
    if pos_rate > 0.5:
        return _is_hint(neg_freq, pos_freq, 1 - pos_rate)
    pos_weight = np.log(_HINT_PURITY / pos_rate)
    neg_weight = np.log((1 - pos_rate) / (1 - _HINT_PURITY))
    return pos_freq * pos_weight - neg_freq * neg_weight > -np.log(_HINT_PRIOR)


def _g_statistic(
    doc_freq: np.ndarray, pos_freq: np.ndarray, n_rows: int, n_positive: int
) -> np.ndarray:
    """Compute the G-test statistic (twice the log-likelihood ratio) of token presence vs. class."""

    def log_likelihood(positives, total):
        class_counts = (positives, total - positives)
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
            for count in class_counts
        )

    absent_log_likelihood = log_likelihood(n_positive - pos_freq, n_rows - doc_freq)
    return 2 * (
        log_likelihood(pos_freq, doc_freq)
        + absent_log_likelihood
        - log_likelihood(n_positive, n_rows)
    )
