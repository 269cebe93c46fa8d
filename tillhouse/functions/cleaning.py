"""Data cleaning rules applied when transforming raw rows into final rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tillhouse.functions.convert import is_full_match

# Business rule constants: amount caps, the mistyped maximum score and the default comment.
EXPENSE_CAP = 5000
REVENUE_CAP = 10000.0
MISTYPED_SCORE = -100
MAX_SCORE = 100
DEFAULT_COMMENT = "No Comments"

# Patterns stripped from phone numbers: a trailing extension and a leading country code.
PHONE_EXTENSION_PATTERN = r"x([0-9]{1,5})\z"
PHONE_COUNTRY_CODE_PATTERN = r"\A(?:001-|\+1-)"

# Booked amounts are entered manually, so allow padding, exponents and forms like ".5" or "5.".
BOOKED_AMOUNT_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def cap_amount(amount: Column, cap: float) -> Column:
    """Limit amounts to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return when(amount > cap, cap).otherwise(amount)


def booked_amount(text: Column) -> Column:
    """Parse and cap a booked revenue amount. Null and malformed values become zero."""
    capped_amount = least(text.try_cast("double"), lit(REVENUE_CAP))
    return when(is_full_match(text, BOOKED_AMOUNT_PATTERN), capped_amount).otherwise(
        0.0
    )


def repaired_score(score: Column) -> Column:
    """Fix the sign of a mistyped maximum score. Other scores, even negative ones, are unchanged."""
    return when(score == MISTYPED_SCORE, MAX_SCORE).otherwise(score)


def comment_or_default(comment: Column) -> Column:
    return coalesce(comment, lit(DEFAULT_COMMENT))


def phone_number(phone: Column) -> Column:
    """Trim a phone number and strip its extension and country code."""
    return regexp_replace(
        trim(phone), f"{PHONE_EXTENSION_PATTERN}|{PHONE_COUNTRY_CODE_PATTERN}", ""
    )


def phone_extension(phone: Column) -> Column:
    """Extract the extension digits, or null if the untrimmed value has no trailing extension."""
    return nullif(regexp_extract(phone, PHONE_EXTENSION_PATTERN, 1), lit(""))
