"""Tests that each corpus pipeline stage removes the expected content and preserves the rest."""

import pytest

import corpus_pipeline
from tests.llm.corpus import FULL_DOCUMENT_COLUMNS, replace_words, generate_text

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def test_each_stage_produces_expected_documents(spark, documents, frame, tmp_path):
    passage = generate_text(900, 60)
    texts = {n: generate_text(n, 80 + n, "aa" if n % 2 else "bb") for n in range(100)}
    # Synthetic low-quality and toxic documents.
    texts |= {n: generate_text(n, 80).replace(" ", "$$$ ") for n in range(100, 130)}
    texts |= {
        n: f"{generate_text(n, 90)} dolt {generate_text(-n, 9)} oaf"
        for n in range(130, 160)
    }
    texts |= {
        200: None,
        201: "",
        202: generate_text(202, 90).translate({n: n + 848 for n in range(97, 122)}),
    }
    texts |= {
        210: texts[1],
        211: replace_words(texts[51], 40),
        230: generate_text(230, 20_000),
    }
    texts |= {
        n: f"{generate_text(n, 50)}{n} {passage} {n % 10}{generate_text(n + 99, 50)}"
        for n in (220, 221)
    }
    languages = {n: "bb" for n in range(0, 100, 2)} | {5: None, 202: None}
    rows = [
        (n, text, languages.get(n, "aa"), None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(not 100 <= n < 130), int(n >= 130)) for n in range(160) if n % 5]
    frame(labels, LABEL_COLUMNS).write.parquet(str(tmp_path / "labels.parquet"))

    docs, expected_ids = documents([*rows, rows[3]], FULL_DOCUMENT_COLUMNS), set(texts)
    dropped_ids_by_stage = [{*range(100, 160), 200, 201}, {202}, {210, 211}, set()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        result_df, expected_ids = (
            spark.read.parquet(str(tmp_path / name)),
            expected_ids - dropped_ids,
        )
        assert result_df.dtypes == docs.dtypes
        assert {row.doc_id for row in result_df.collect()} == expected_ids, name
        docs = result_df

    remaining_rows = docs.collect()
    expected_texts = {n: texts[n].replace(f" {passage} ", "") for n in expected_ids}
    assert sorted((row.doc_id, row.text) for row in remaining_rows) == sorted(
        expected_texts.items()
    )
    assert all(row.n_chars == len(row.text) for row in remaining_rows)
    segments_df = corpus_pipeline.pack_into_sequences(spark, docs, str(tmp_path))
    assert {row.doc_id for row in segments_df.collect()} == expected_ids


@pytest.mark.parametrize(
    ("texts", "packed"), [([], []), ([None, "12", "some words"], [2])]
)
def test_pipeline_runs_without_labels_or_languages(
    spark, frame, tmp_path, texts, packed
):
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    frame(rows, FULL_DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame([], LABEL_COLUMNS).write.parquet(str(tmp_path / "labels.parquet"))
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == packed
