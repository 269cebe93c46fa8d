"""Edge-case tests for column expressions, with ANSI mode enabled and disabled."""

import hashlib
import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support.compare import assert_same_rows
from tillhouse.entities import REVIEW
from tillhouse.functions import cleaning, convert
from tillhouse.functions.ordering import highest, latest, lowest, build_sort_key
from tillhouse.functions.rows import fingerprint
from tillhouse.plans.changes import fingerprint_reviews

LOWEST_LONG, HIGHEST_LONG = -(2**63), 2**63 - 1

# The phone numbers are synthetic.
CASES = {
    convert.round_to_long: [
        (2.5, 3),
        (3.5, 4),
        (-2.5, -3),
        (2.49, 2),
        (0.49999999999999994, 0),
        (4503599627370497.0, 4503599627370497),
        (float(LOWEST_LONG), LOWEST_LONG),
        (float(2**63), None),
        (float("nan"), None),
        (float("-inf"), None),
        (None, None),
    ],
    convert.parse_long: [
        ("+2.5", 3),
        ("-0.4", 0),
        ("007", 7),
        ("1.", None),
        ("1\n", None),
    ],
    convert.parse_date: [
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("0000-01-01", None),
        ("2024", None),
    ],
    convert.parse_timestamp: [
        ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10 23:59:60", None),
        ("2024-03-10 02:30:00Z", None),
    ],
    cleaning.booked_amount: [
        ("1234.56", 1234.56),
        (" -.5e1 ", -5.0),
        ("10000.01", 10000.0),
        ("NaN", 0.0),
        ("12d", 0.0),
        (None, 0.0),
    ],
    cleaning.repaired_score: [(-100, 100), (-99, -99), (None, None)],
    cleaning.phone_number: [
        ("001-555-010-1234x567", "555-010-1234"),
        ("001-+1-555-010-1234", "+1-555-010-1234"),
        ("555.010.1234x12 ", "555.010.1234"),
        ("555.010.1234 x12", "555.010.1234 "),
        ("555-010-1234x123456", "555-010-1234x123456"),
        ("555-010-1234x12\n", "555-010-1234x12\n"),
    ],
    cleaning.phone_extension: [
        ("5550101234x07", "07"),
        ("5550101234x07 ", None),
        ("1X2", None),
    ],
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def values(spark, items: list):
    return spark.range(1).select(explode(lit(items)).alias("value"))


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, either_mode, function):
    inputs, expected = zip(*CASES[function])
    results = values(spark, list(inputs)).select(function(col("value"))).collect()
    assert tuple(row[0] for row in results) == expected


def test_cap_amount_preserves_nulls_and_amounts_within_cap(spark):
    capped_df = values(spark, [5000, 5001, -5, None]).select(
        cleaning.cap_amount(col("value"), 5000)
    )
    assert [row[0] for row in capped_df.collect()] == [5000, 5000, -5, None]


@pytest.mark.parametrize(
    ("criterion", "best_first"),
    [
        (highest, [HIGHEST_LONG, 0, LOWEST_LONG + 1, LOWEST_LONG, None]),
        (highest, [1.5, 1e-300, 0.0, float("-inf"), None]),
        (lowest, ["", "Z", "a", "￮", "😀", None]),
        (latest, [date(9999, 12, 31), date(1970, 1, 1), date(1900, 1, 1), None]),
    ],
)
def test_sort_keys_order_nulls_last(spark, either_mode, criterion, best_first):
    sorted_df = values(spark, best_first[::-1]).orderBy(
        build_sort_key(criterion("value"))
    )
    assert [row.value for row in sorted_df.collect()] == best_first


def test_conform_to_schema_selects_and_casts_columns_by_name(spark):
    df = spark.sql("SELECT 'x' AS surplus, 2.5D AS amount, '2024-01-31' AS day")
    conformed_df = convert.conform_to_schema(df, {"day": "date", "amount": "bigint"})
    assert conformed_df.first() == (date(2024, 1, 31), 3)
    with pytest.raises(ValueError, match="absent"):
        convert.conform_to_schema(df, {"absent": "string"})


def test_fingerprint_is_md5_of_canonical_json(spark, data):
    def hash_row(row: tuple) -> str:
        non_null = {
            name: value
            for name, value in zip(REVIEW.raw_columns, row)
            if value is not None
        }
        text = json.dumps(
            non_null, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        text = re.sub(
            r"(\\u)(....)|\\.", lambda m: m[1] + m[2].upper() if m[1] else m[0], text
        )
        return hashlib.md5(text.encode()).hexdigest()

    expected = [(*row, hash_row(row)) for row in data.raw(REVIEW)]
    assert_same_rows(fingerprint_reviews(spark, data.path), expected)


def test_positive_and_negative_zero_have_same_fingerprint(spark):
    fingerprints_df = values(spark, [0.0, -0.0]).select(
        fingerprint({"value": "double"})
    )
    assert fingerprints_df.distinct().count() == 1
