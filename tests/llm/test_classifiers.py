"""Tests for the language and quality classifiers, evaluated on held-out documents."""

import math
import zlib

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import DOCUMENT_COLUMNS, EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.quality import (
    CoTrainingConfig,
    co_train,
    is_acceptable,
    score_documents,
)

DOCUMENT_COLUMNS_WITH_LANG = {**DOCUMENT_COLUMNS, "lang": "string"}
LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def verdicts(documents, model, texts: list) -> list[tuple]:
    return (
        identify_languages(documents(texts), model)
        .select("lang_pred", "score")
        .collect()
    )


def test_language_model_prefers_words_and_backs_off_to_shorter_ngrams(documents):
    rows = [(1, "cat dog dog dog", "x"), (2, "cats cater catch zzz", "y")]
    rows += [(3, None, "z"), (4, "q", None)]
    model = train_language_model(
        documents(rows * 2, DOCUMENT_COLUMNS_WITH_LANG), min_frequency=1e-3
    )
    assert model.languages == ("x", "y")
    predictions = verdicts(documents, model, ["CAT", "catcher", "dogma", "qzq", "ωω"])
    assert [language for language, _ in predictions] == ["x", "y", "x", "y", "x"]
    assert predictions[0].score == pytest.approx(0.25 / (0.25 + 1e-4))
    assert predictions[-1].score == 0


def test_language_uses_full_text_and_is_undetermined_without_letters(documents):
    rows = [
        (n, generate_text(n, 300, language), language)
        for n, language in enumerate([*SYLLABLES] * 3)
    ]
    model = train_language_model(documents(rows, DOCUMENT_COLUMNS_WITH_LANG))
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        f"{generate_text(50, 5_000)} {generate_text(51, 30_000, 'cc')}",
        generate_text(52, 8, "bb"),
    ]
    predictions = verdicts(documents, model, texts)
    letter_flags = [any(map(str.isalpha, text or "")) for text in texts]
    assert [row.lang_pred != "und" for row in predictions] == letter_flags
    assert all(
        0 <= row.score <= has_letter
        for row, has_letter in zip(predictions, letter_flags)
    )
    assert [row.lang_pred for row in predictions[-2:]] == ["cc", "bb"]


def test_language_is_undetermined_without_training_data(documents):
    model = train_language_model(documents([], DOCUMENT_COLUMNS_WITH_LANG))
    assert verdicts(documents, model, ["words"]) == [("und", 0.0)]
    assert verdicts(documents, model, []) == []


def test_language_accuracy_on_held_out_documents(spark, larger_sample):
    docs = queries.read_table(spark, larger_sample.path, "documents")
    rows = (
        queries.predict_languages(spark, larger_sample.path)
        .join(docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_and_toxicity_accuracy_on_held_out_documents(spark, larger_sample):
    docs, labels = (
        queries.read_table(spark, larger_sample.path, name)
        for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter("doc_id % 4 <> 0"))
    rows = (
        score_documents(docs, model)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    for target in ("quality", "toxic"):
        is_correct = [(row[f"{target}_score"] > 0.5) == row[target] for row in rows]
        assert sum(is_correct) >= 0.95 * len(is_correct)


def test_co_training_learns_features_from_unlabelled_documents(documents, frame):
    # All synthetic junk is formatted as a menu, but only unlabelled pages use tildes as separators.
    def generate_menu(seed: int, separator: str) -> str:
        return generate_text(seed, 60).replace(" ", f" {separator} ")

    texts = [
        (
            generate_menu(n, "|" if n < 120 else "~")
            if n % 3 == 0
            else generate_text(n, 60)
        )
        for n in range(500)
    ]
    docs = documents(texts)
    labels = frame([(n, int(n % 3 > 0), None) for n in range(120)], LABEL_COLUMNS)
    junk_feature_counts = []
    for passes in (0, 2):
        model = co_train(docs, labels, settings=CoTrainingConfig(passes))
        content_view, _ = model.classifiers["quality"].views
        junk_feature_counts.append(sum(content_view.weights[:-1] < -2))
    assert junk_feature_counts == [1, 2]


def test_words_too_rare_for_individual_weights_are_pooled(documents, frame):
    # Sixty synthetic insults; each labelled one occurs in only six documents.
    insults = [f"zz{first}{second}" for first in "abcdef" for second in "abcdefghij"]

    def build_text(n: int) -> str:
        doc_insults = [
            insults[(n // 10 * step + step) % 60] for step in (1, 7, 11) if n % 10 == 0
        ]
        return " ".join([generate_text(n, 40), *doc_insults])

    docs = documents([build_text(n) for n in range(1600)])
    labels = frame([(n, None, int(n % 10 == 0)) for n in range(1200)], LABEL_COLUMNS)
    scored_df = score_documents(
        docs, co_train(docs, labels, settings=CoTrainingConfig(passes=0))
    )
    flagged_ids = {
        row.doc_id
        for row in scored_df.filter("doc_id >= 1200 AND toxic_score > 0.5").collect()
    }
    assert flagged_ids <= set(range(1200, 1600, 10)) and len(flagged_ids) >= 36


def test_edge_case_documents_and_labels_produce_valid_scores(documents, frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 40))] * 2,
        (21, "$$$ !!!"),
        (None, generate_text(2, 40)),
    ]
    labels = [(20, 1, 0), (20, 1, 0), (21, 0, None), (4, 0, 0), (4, 1, 0)]
    labels += [(0, 1, 1), (None, 0, 1), (99, 0, 1)]
    docs = documents(rows).withColumns(
        {"source": lit(None), "quality_score": lit("stale")}
    )
    scored_rows = score_documents(
        docs, co_train(docs, frame(labels, LABEL_COLUMNS))
    ).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == rows
    for row in scored_rows:
        assert (0 < row.quality_score <= 1) == bool((row.text or "").strip())
        assert math.isfinite(row.quality_score) and row.toxic_score < 0.5


def test_non_blank_text_is_accepted_without_labels(documents, frame):
    model = co_train(documents([]), frame([], LABEL_COLUMNS))
    is_accepted = is_acceptable(col("quality_score"), col("toxic_score"))
    scored_df = score_documents(documents(["text", None]), model)
    assert scored_df.select(is_accepted).collect() == [(True,), (False,)]
    assert score_documents(documents([]), model).collect() == []


def test_quality_query_keeps_clean_and_drops_low_quality_documents(spark, sample):
    scored_df = queries.score_quality(spark, sample.path)
    rows = scored_df.join(
        queries.read_table(spark, sample.path, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read_table(spark, sample.path, "documents").count()
    assert all(row.kept for row in rows if (row.quality, row.toxic) == (1, 0))
    assert not any(row.kept for row in rows if row.quality == 0)
