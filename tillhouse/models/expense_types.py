"""Expense classification from claim descriptions using multinomial naive Bayes.

The model is a table of word counts that is joined to the descriptions, so there is no limit on the
vocabulary size or the number of categories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    size,
    struct,
    unhex,
    when,
)

from tillhouse.operators.joins import look_up
from tillhouse.session import materialize

SMOOTHING = 0.01


def predict_expense_types(raw_expenses: DataFrame, settled_before: date) -> DataFrame:
    """Predict a category for each uncategorized, undated or unsettled claim with a description.

    The model is trained on categorized claims dated before ``settled_before``. Predictions use only
    the full description and consider categories whose training data contains at least one of its
    words. Descriptions with no known words fall back to the most common category.
    """
    claims = raw_expenses.filter(col("comments").isNotNull())
    is_settled = col("category").isNotNull() & (
        col("dates") < settled_before
    ).eqNullSafe(True)
    open_claims = claims.filter(~is_settled).select(
        "expense_id", "dates", "comments", "category"
    )

    # Append an empty sentinel word to each claim, so its count is the number of claims.
    words = explode(array_append(_words(), "")).alias("word")
    training_claims = claims.filter(is_settled)
    word_counts = (
        training_claims.select("category", words).groupBy("category", "word").count()
    )
    word_counts = materialize(word_counts, "word-counts")
    is_sentinel = col("word") == ""
    count = col("count")
    vocab_size, most_common = word_counts.agg(
        count_distinct("word"),
        F.max(when(is_sentinel, struct(count, "category")))["category"],
    ).first()
    category_stats = word_counts.groupBy("category").agg(
        log(F.sum(when(is_sentinel, count))).alias("prior"),
        (-log(F.sum(when(~is_sentinel, count)) / SMOOTHING + vocab_size)).alias(
            "per_word"
        ),
    )

    hashed_claims = open_claims.withColumn("digest", unhex(md5("comments")))
    predictions = look_up(
        hashed_claims,
        _classify_descriptions(hashed_claims, word_counts, category_stats),
        ["digest"],
    )
    predicted_category = coalesce("best", lit(most_common).cast("string"))
    return predictions.select(
        *open_claims.columns, predicted_category.alias("predicted_category")
    )


def _classify_descriptions(
    claims: DataFrame, word_counts: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Return the ``digest`` and top-scoring category (``best``) of each distinct description."""
    descriptions = claims.select("digest", _words().alias("words")).distinct()
    occurrences = descriptions.select(
        "digest", size("words").alias("length"), explode("words").alias("word")
    )
    # Log-likelihood gain over an unseen word. Decimals make the sum independent of row order.
    gain = log1p(col("count") / SMOOTHING).cast("decimal(8,5)")
    category_gains = (
        look_up(occurrences, word_counts, ["word"])
        .filter("category IS NOT NULL")
        .groupBy("digest", "length", "category")
        .agg(F.sum(gain).alias("gain"))
    )
    scored_category = struct(
        expr("prior + length * per_word + gain").alias("score"), "category"
    )
    candidates = look_up(category_gains, category_stats, ["category"]).groupBy("digest")
    return candidates.agg(F.max(scored_category)["category"].alias("best"))


def _words() -> Column:
    return regexp_extract_all(lower("comments"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
