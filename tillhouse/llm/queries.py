"""Queries that run each corpus operator on a full table, given a session and an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tillhouse.llm import bpe, quality, sharding
from tillhouse.llm.embedding_duplicates import embedding_components
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.neighbours import PermutationIndex
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.repeats import remove_byte_spans, mark_repeated_spans
from tillhouse.llm.tokens import token_count, resolve_tokenizer_path
from tillhouse.session import new_work_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def find_embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in the similarity graph.

    Edges link vectors with the same label, using a cosine similarity threshold of 0.93.
    """
    return embedding_components(
        read_table(spark, input_dir, "embeddings"), threshold=0.93
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))
    encoded_df = bpe.encode(read_table(spark, input_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        read_table(spark, input_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, input_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def write_document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the documents as shards and return each one's shard, slot and written size in bytes."""
    docs = read_table(spark, input_dir, "documents")
    assigned_df = sharding.assign_shards(docs, sharding.plan_shards(docs))
    written_df = sharding.write_shards(assigned_df, new_work_path(spark, "shards"))
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return written_df.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def find_text_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    marked_df = mark_repeated_spans(
        read_table(spark, input_dir, "documents"), length=200
    )
    text = coalesce("text", lit(""))
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return marked_df.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(remove_byte_spans(text, spans), 256).alias("kept_sha256"),
    )


def find_nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), count=5
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and whether it passes the filter."""
    docs = read_table(spark, input_dir, "documents")
    model = quality.co_train(docs, read_table(spark, input_dir, "labels"))
    scores = col("quality_score"), col("toxic_score")
    passes_filter = quality.is_acceptable(*scores).alias("kept")
    return quality.score_documents(docs, model).select("doc_id", *scores, passes_filter)


def detect_document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and the most restrictive one."""
    return scan_licenses(read_table(spark, input_dir, "documents"))
