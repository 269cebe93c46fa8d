"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its longest character n-grams present in the model. Each text is
assigned the language with the highest total word score.

Training pre-aggregates word counts within each task before the shuffle and derives n-gram counts
from the distinct words, so frequent words and a dominant language cause no skew. Scoring requires
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm import arrays
from tillhouse.llm.characters import LETTER, MARK, classify_bytes, decode_code_points
from tillhouse.llm.frames import scratch, sanitize_utf8
from tillhouse.operators.joins import look_up

UNDETERMINED = "und"

# Whole words are stored as n-grams of order 0.
_WORD_ORDER = 0
_BATCH_BYTES = 4 * 2**20


class FrequencyTable(NamedTuple):
    """Features of one order. ``bounds`` holds their offsets into ``languages`` and ``gains``."""

    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    # Log10 ratio of the feature's frequency to the frequency assumed for an unseen feature.
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted languages, with frequency tables for words and each n-gram order."""

    languages: tuple[str, ...]
    tables: tuple[FrequencyTable, ...]

    def verdict(self, text_column: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and its confidence ``score`` from 0 to 1.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model has no languages. Ties resolve to the first language, with score 0 if the text has no
        known features.
        """

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            # Each distinct word gets a score per language, so more languages need smaller chunks.
            max_bytes = _BATCH_BYTES // (1 + len(self.languages) // 16)
            row_slices = arrays.slice_by_size(arrays.byte_lengths(texts), max_bytes)
            return pa.concat_arrays(
                [self._predict(texts[row_slice]) for row_slice in row_slices]
            )

        return predict(sanitize_utf8(text_column))

    def _predict(self, texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        word_counts = np.diff(offsets)
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(words):
            encoded = words.dictionary_encode()
            non_empty = np.flatnonzero(word_counts)
            word_ids = encoded.indices.to_numpy().astype(np.intp)
            gains = self._word_gains(encoded.dictionary)
            totals = np.array(
                [np.add.reduceat(row[word_ids], offsets[non_empty]) for row in gains]
            )
            predictions[non_empty] = totals.argmax(axis=0)
            # Words in a text aren't independent, so evidence scales with sqrt(word count).
            odds = 10 ** (
                (totals - totals.max(axis=0)) / np.sqrt(word_counts[non_empty])
            )
            scores[non_empty] = (totals.max(axis=0) > 0) / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain of each word's most specific known features, per language."""
        gains = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for order in (_WORD_ORDER, *range(len(self.tables) - 1, 0, -1)):
            table = self.tables[order]
            features, word_ids = _extract_features(words.take(unscored), order)
            feature_ids = table.features.get_indexer(features)
            feature_ids, word_ids = (
                feature_ids[feature_ids >= 0],
                word_ids[feature_ids >= 0],
            )
            match_counts = np.bincount(word_ids, minlength=len(unscored))
            lengths = table.bounds[feature_ids + 1] - table.bounds[feature_ids]
            entries = arrays.expand_ranges(table.bounds[feature_ids], lengths)
            word_ids = np.repeat(word_ids, lengths)
            flat_indices = (
                table.languages[entries] * np.int64(len(words)) + unscored[word_ids]
            )
            np.add.at(
                gains.ravel(),
                flat_indices,
                table.gains[entries] / match_counts[word_ids],
            )
            unscored = unscored[match_counts == 0]
        return gains


def train_language_model(
    docs: DataFrame,
    max_order: int = 5,
    min_frequency: float = 2e-6,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model from word and n-gram counts over the full text of all labelled documents.

    The model keeps features with a relative frequency of at least ``min_frequency`` within their
    language and order. It therefore has at most ``(max_order + 1) / min_frequency`` entries per
    language, regardless of corpus size, and can be sent to every task. Rows with a null text or
    language are ignored, duplicate rows count each time, and empty input gives a model with no
    languages.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("lang"),
        sanitize_utf8(text_column).alias("text"),
    )
    feature_counts = (
        labelled.where("lang IS NOT NULL")
        .mapInArrow(_count_words, "lang string, word binary, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_count_features, max_order),
            "lang string, gram int, feature bigint, n bigint",
        )
        .groupBy("lang", "gram", "feature")
        .agg(F.sum("n").alias("n"))
    )
    with scratch(docs.sparkSession, "language-counts") as store:
        counts = store(feature_counts)
        totals = store(counts.groupBy("lang", "gram").agg(F.sum("n").alias("total")))
        frequent_features = (
            look_up(counts, totals, ["lang", "gram"])
            .selectExpr("lang", "gram", "feature", "n / total AS frequency")
            .where(col("frequency") >= min_frequency)
            .toArrow()
            .sort_by([("feature", "ascending"), ("lang", "ascending")])
        )
    languages = frequent_features["lang"].unique().sort()

    def build_table(order: int) -> FrequencyTable:
        entries = frequent_features.filter(pc.equal(frequent_features["gram"], order))
        features = entries["feature"].to_numpy()
        offsets = arrays.find_run_offsets(features)
        # Smoothing: a feature unseen in a language is assigned a frequency of min_frequency / 10.
        gains = np.log10(10 * entries["frequency"].to_numpy() / min_frequency).astype(
            np.float32
        )
        language_ids = pc.index_in(entries["lang"], languages).to_numpy()
        return FrequencyTable(
            pd.Index(features[offsets[:-1]]), offsets, language_ids, gains
        )

    return LanguageModel(
        tuple(languages.to_pylist()), tuple(map(build_table, range(max_order + 1)))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    Only the text column is read. See :meth:`LanguageModel.verdict` for empty texts and ties.
    """
    prediction = model.verdict(text_column)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words (runs of letters and combining marks) and per-text offsets."""
    data, offsets = arrays.unpack_binary(pc.utf8_lower(texts))
    classes = classify_bytes(data)
    is_letter = classes == LETTER
    is_mark = classes == MARK
    runs = arrays.find_run_offsets(is_letter | is_mark, within=offsets)
    starts = runs[:-1]
    is_word = (
        np.logical_or.reduceat(is_letter, starts)
        if is_mark.any()
        else is_letter[starts]
    )
    return arrays.pack_binary(data, runs).filter(is_word), np.searchsorted(
        starts[is_word], offsets
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their space-padded n-grams, and each hash's word index."""
    if order == _WORD_ORDER:
        data, offsets = arrays.unpack_binary(words)
        hashes = arrays.hash_ranges(data, offsets[:-1], offsets[1:])
        return hashes.view(np.int64), np.arange(len(words))
    # Don't pad unigrams: a lone space would match even for words in an unseen script.
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    code_points = decode_code_points(arrays.unpack_binary(padded)[0])
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - order + 1, 0)
    starts = arrays.expand_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(order):
        hashes += code_points[shift:][starts]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for chunk in arrays.split_batches([rows], "text", 2 * _BATCH_BYTES):
                words, counts = _words(chunk["text"])[0].value_counts().flatten()
                labels = pa.repeat(language, len(words))
                yield pa.record_batch({"lang": labels, "word": words, "n": counts})


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "word", 2**20):
        for language, rows in _group_by_language(batch):
            for order in range(max_order + 1):
                features, word_ids = _extract_features(rows["word"], order)
                feature_ids, distinct = pd.factorize(features)
                counts = np.bincount(
                    feature_ids, rows["n"].to_numpy()[word_ids]
                ).astype(np.int64)
                labels = pa.repeat(language, len(counts))
                orders = np.full(len(counts), order, np.int32)
                yield pa.record_batch(
                    {"lang": labels, "gram": orders, "feature": distinct, "n": counts}
                )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))
