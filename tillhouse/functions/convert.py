"""Strict type conversions that return null on invalid input, regardless of ANSI mode.

Spark's built-in casts accept padding, partial dates and suffixes such as ``12d``, and they
truncate fractions. Each parser here validates the string format before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.schema import Columns

# Accepted value formats for files in the landing zone.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_LONG_LIMIT = float(2**63)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def fits_long(number: Column) -> Column:
    """Check that a double is in bigint range. False for NaN, which sorts above every number."""
    return (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)


def round_to_long(number: Column) -> Column:
    """Round a double half away from zero. Return null if the result doesn't fit in a bigint."""
    integer_part = number.try_cast("bigint")
    # The doubled fraction truncates to 1 or -1 when the fraction's magnitude is at least 0.5.
    # This is exact and, unlike round(), avoids allocating a BigDecimal for every value.
    carry = ((number - integer_part) * 2).try_cast("bigint")
    return when(fits_long(number), integer_part + carry)


def parse_long(text: Column) -> Column:
    """Parse a plain decimal string as a bigint, rounding half away from zero."""
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    return when(is_full_match(text, DECIMAL_PATTERN), rounded)


def parse_double(text: Column) -> Column:
    """Parse a plain decimal string as a double."""
    return when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``, or null if invalid."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    "bigint": parse_long,
    "double": parse_double,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a column to the target type, using a strict conversion where one exists."""
    if source_type == target_type:
        return value
    if source_type == "string" and target_type in _PARSERS:
        return _PARSERS[target_type](value)
    if (source_type, target_type) == ("double", "bigint"):
        return round_to_long(value)
    return value.cast(target_type)


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns by name, in schema order, converted to their declared types."""
    source_types = dict(df.dtypes)
    if missing_cols := [name for name in schema if name not in source_types]:
        raise ValueError(f"The rows lack the declared columns {missing_cols}")
    return df.select(
        [
            (
                name
                if source_types[name] == dtype
                else convert(col(name), source_types[name], dtype).alias(name)
            )
            for name, dtype in schema.items()
        ]
    )
