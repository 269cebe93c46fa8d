"""Licence detection by the Dice coefficient of word bigrams, using built-in Spark functions.

Texts and templates are tokenized into lower-case words. Each text is then compared as a whole and
by paragraph, line and sentence. Two filters prune comparisons that can't reach the threshold ``t``:

* Size filter: the bigram counts of a passage and a template must be within a factor ``t / (2 - t)``
  of each other. Templates are exploded over their compatible size buckets to allow an equi-join.
* Bigram prefilter: a passage must share that fraction of a template's bigrams, so it must contain
  one of the longest ones. Ordinary prose rarely does, so most texts are dropped in the first pass.

Only the matches are shuffled.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log2,
    lower,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from tillhouse.schema import sql_text

# Templates are broadcast, so their total text size is capped.
MAX_TEMPLATE_BYTES = 2**22

# The join key is a log-scale size bucket, so each template is replicated only a few times.
_SIZE_BUCKETS_PER_DOUBLING = 4
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# Paragraphs end at a line that is blank or contains only comment markers.
_PASSAGE_BREAK_PATTERNS = (r"\n[ \t\r#*/;-]*\n", r"\n", r"[.!?]\s")
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` with all its ``licenses`` and details of the strictest match.

    ``license``, ``terms``, ``dice`` and ``passage`` describe the match with the most restrictive
    terms, though any licence takes precedence over a bare "All rights reserved". Ties go to a match
    that extends another licence, then the higher coefficient, then the name that sorts last. Each
    passage matches only its most similar template, and a licence that a match extends is omitted.

    Unmatched texts, including null and empty ones, get an empty ``licenses`` array and nulls in the
    other columns. Rows with the same id, including null, are aggregated together. Other input
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if (
        not 0
        < sum(len(template.text.encode()) for template in templates)
        <= MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"Templates must hold from 1 to {MAX_TEMPLATE_BYTES} bytes of text"
        )
    texts = select_id_and_text(docs, id_column, text_column)
    template_df = _build_template_table(docs.sparkSession, templates)
    min_ratio = threshold / (2 - threshold) - _EPSILON
    prefilter_bigrams = _select_prefilter_bigrams(
        [row.words for row in template_df.select("words").collect()], min_ratio
    )

    passage_size = F.size("bigrams")
    template_size = F.size("template_bigrams")
    size_buckets = sequence(
        _size_bucket(template_size * min_ratio), _size_bucket(template_size / min_ratio)
    )
    bucketed_templates = (
        template_df.drop("words")
        .filter(template_size > 0)
        .withColumn("size_class", explode(size_buckets))
    )
    dice = (
        2
        * F.size(array_intersect("bigrams", "template_bigrams"))
        / (passage_size + template_size)
    )
    size_in_range = passage_size.between(
        template_size * min_ratio, template_size / min_ratio
    )
    best_matches = (
        _extract_candidate_passages(texts, prefilter_bigrams)
        .withColumn("size_class", _size_bucket(passage_size))
        .join(broadcast(bucketed_templates), "size_class")
        .withColumn("dice", when(size_in_range, dice))
        .filter(col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(
            F.max(struct("dice", "strictness", "license", "terms", "extends")).alias(
                "match"
            )
        )
        .select("doc_id", "passage", "match.*")
    )
    match_sort_key = struct(
        "strictness", col("extends") != "", "dice", "license", "terms", "passage"
    )
    license_ids = array_except(collect_set("license"), collect_set("extends"))
    return (
        best_matches.unionByName(texts.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(match_sort_key).alias("top"),
            sort_array(license_ids).alias("licenses"),
        )
        .select(
            "doc_id", "top.license", "top.terms", "top.dice", "top.passage", "licenses"
        )
    )


def tokenize_words(text: Column) -> Column:
    """Split text into lower-case words and numbers, normalizing ``licence`` to ``license``."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, _WORD_SEPARATOR_PATTERN), "")


def word_bigrams(words: Column) -> Column:
    """Return the distinct pairs of consecutive words."""
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return array_distinct(
        zip_with(left_words, right_words, lambda a, b: concat_ws(" ", a, b))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    values_sql = ", ".join(
        f"({TERMS.index(template.terms)}, {', '.join(map(sql_text, template))})"
        for template in templates
    )
    return (
        spark.sql(f"VALUES {values_sql}")
        .toDF("strictness", *LicenseTemplate._fields)
        .withColumn("words", tokenize_words(col("text")))
        .withColumn("template_bigrams", word_bigrams(col("words")))
        .drop("text")
    )


def _select_prefilter_bigrams(
    template_words: Sequence[Sequence[str]], min_ratio: float
) -> list[str]:
    """Select bigrams such that any passage matching a template must contain at least one.

    Bigrams of two long words are preferred, as they tend to be rarer.
    """
    selected: set[tuple[str, str]] = set()
    for words in sorted(template_words, key=len):
        bigrams = set(pairwise(words))
        for bigram in sorted(
            bigrams, key=lambda pair: (-len(pair[0]) * len(pair[1]), pair)
        ):
            if len(bigrams - selected) < min_ratio * len(bigrams):
                break
            selected.add(bigram)
    return sorted(map(" ".join, selected))


def _extract_candidate_passages(
    texts: DataFrame, prefilter_bigrams: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, ``passage`` and ``bigrams`` for each passage with a prefilter bigram."""
    # Spark turns an IN list of literals into a hash set once per task. The list can't be empty.
    in_list_sql = ", ".join(map(sql_text, prefilter_bigrams or [""]))
    is_prefilter_bigram = (
        f"(first, second) -> concat(first, ' ', second) IN ({in_list_sql})"
    )
    passes_prefilter = f"array_contains(zip_with(words, slice(words, 2, size(words)), {is_prefilter_bigram}), true)"
    passages = concat(
        array("text"), *(split("text", pattern) for pattern in _PASSAGE_BREAK_PATTERNS)
    )

    def evaluate_once(value: Column) -> Column:
        # A generator blocks pushdown of filters and join keys, which would recompute the value.
        return explode_outer(array(value))

    return (
        texts.withColumn("words", evaluate_once(tokenize_words(col("text"))))
        .filter(passes_prefilter)
        .select("doc_id", explode_outer(array_distinct(passages)).alias("passage"))
        .withColumn("words", evaluate_once(tokenize_words(col("passage"))))
        .filter(passes_prefilter)
        .select(
            "doc_id",
            "passage",
            evaluate_once(word_bigrams(col("words"))).alias("bigrams"),
        )
    )


def _size_bucket(size: Column) -> Column:
    return floor(log2(greatest(size, lit(1))) * _SIZE_BUCKETS_PER_DOUBLING)
