"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and fits any models it needs on that data. Results are
written to Parquet between stages, so losing an executor never recomputes a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    exists,
    length,
    octet_length,
    size,
    struct,
    when,
)

from tillhouse.llm.frames import stored
from tillhouse.llm.language import UNDETERMINED, train_language_model
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import co_train, is_acceptable
from tillhouse.llm.queries import TOKENIZER_FILE, read_table
from tillhouse.llm.repeats import mark_repeated_spans, remove_spans
from tillhouse.llm.tokens import resolve_tokenizer_path

MIN_LANGUAGE_SCORE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out likely low-quality or toxic documents, using classifiers trained on ``labels``.

    Null and blank texts are also dropped. If there are no labels, all other documents are kept.
    """
    scores = co_train(docs, read_table(spark, sf_dir, "labels")).scores()
    return docs.filter(is_acceptable(scores["quality"], scores["toxic"]))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. Without language labels, all others are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    pred = model.verdict()
    is_confident = (pred["lang_pred"] != UNDETERMINED) & (
        pred["score"] >= MIN_LANGUAGE_SCORE
    )
    return docs.filter(is_confident)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact or near duplicates.

    Repeated rows are reduced to one. Null and blank texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least 200 bytes and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Documents with no repeated passage,
    including null and empty ones, are left unchanged.
    """
    # Wrap the input columns in a struct to avoid name collisions with the span columns.
    nested_df = docs.select(struct("*").alias("row"))
    marked_df = mark_repeated_spans(
        nested_df, length=200, id_column="row.doc_id", text_column="row.text"
    )
    row = col("row")
    spans = col("repeated_spans")
    remaining_text = col("rest")
    is_fully_repeated = exists(
        spans, lambda span: span.stop - span.start == octet_length(row["text"])
    )
    cleaned_row = row.withField("text", remaining_text).withField(
        "n_chars", length(remaining_text)
    )
    return (
        marked_df.filter(~is_fully_repeated)
        .withColumn("rest", remove_spans(row["text"], spans))
        .select(when(size(spans) == 0, row).otherwise(cleaned_row).alias("row"))
        .select("row.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into segments of 2048-token sequences. Null text is treated as empty."""
    segments_df = pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Extra columns are preserved until packing."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
