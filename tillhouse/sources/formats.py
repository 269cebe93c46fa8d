"""CSV and JSON parsers that use built-in expressions to parse each file within a single row.

Keeping one row per file lets a load accept or reject a whole file without a shuffle or a join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from tillhouse.schema import Columns

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTED_LINE = rf'((?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))*+)(?:\r?\n|\z)'
_QUOTED_FIELD = rf"({_QUOTED}|[^,]*+),"

# Standard JSON tokens. Spark's parser is more lenient, accepting single quotes and NaN for example.
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PUNCTUATION = r"[\[\]{}:, \t\r\n]++"
_JSON_TOKENS = (
    rf'\A(?:{_PUNCTUATION}|"{_STRING_CONTENT}"|{_NUMBER}(?!\s*:)|true|false|null)*+\z'
)
_SCALAR = rf'"({_STRING_CONTENT})"|({_NUMBER})'
_TAGGED_SCALAR = rf'(")\|({_STRING_CONTENT}")|"({_NUMBER})\|"'
_EOF_MARKER = '{"end of file":""}'


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive value, evaluating it once however often it is referenced."""
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class CsvFormat:
    """CSV with a single header line. Fields map to columns by position.

    Attributes:
        quoted: Whether double quotes may enclose commas, line breaks and doubled quotes.
        null_markers: Field values treated as null, whether quoted or not.
    """

    quoted: bool = True
    null_markers: tuple[str, ...] = ("",)

    def records(self, body: Column) -> Column:
        """Parse a file into an array of field arrays, skipping the header and empty lines."""
        lines = F.filter(
            self._lines(body), lambda line, index: (index > 0) & (line != "")
        )
        return transform(lines, self._fields)

    def texts(self, record: Column, columns: Columns) -> list[Column]:
        """Extract each column as a string, or null if the field is missing or a null marker."""
        return [
            self.unless_null_marker(get(record, index)) for index in range(len(columns))
        ]

    def unless_null_marker(self, field: Column) -> Column:
        return when(~field.isin(*self.null_markers), field)

    def columns(self, body: Column) -> Column:
        """Return each header name with its non-null values, or null if there are no records."""

        def to_columns(file: Column) -> Column:
            def build_column(name: Column) -> Column:
                index = (array_position(file["header"], name) - 1).cast("int")
                fields = transform(file["records"], lambda record: get(record, index))
                return _column_struct(
                    name, F.filter(fields, lambda f: ~f.isin(*self.null_markers))
                )

            column_structs = transform(array_distinct(file["header"]), build_column)
            return when(array_size(file["records"]) > 0, column_structs)

        header = evaluate_once(self._lines(body)[0], self._fields)
        return evaluate_once(
            struct(header.alias("header"), self.records(body).alias("records")),
            to_columns,
        )

    def _lines(self, body: Column) -> Column:
        if self.quoted:
            return regexp_extract_all(body, lit(_QUOTED_LINE))
        return split(body, r"\r?\n")

    def _fields(self, line: Column) -> Column:
        split_fields = split(line, ",")
        if not self.quoted:
            return split_fields
        fields = regexp_extract_all(concat(line, lit(",")), lit(_QUOTED_FIELD))
        return when(line.contains('"'), transform(fields, _unquote)).otherwise(
            split_fields
        )


@dataclass(frozen=True)
class JsonFormat:
    """JSON with one object or an array of objects per file. Fields map to columns by exact name.

    Before parsing, numbers are tagged as ``"<number>|"`` and strings as ``"|<string>"``. This
    preserves the exact text of numbers of any size while distinguishing them from strings.
    """

    def records(self, body: Column) -> Column:
        """Parse a file into an array of maps with tagged keys and values, or null if invalid."""
        objects = _parse_json_elements(body, "map<string,string>")
        validated = evaluate_once(
            objects, lambda items: when(~exists(items, isnull), items)
        )
        return when(body == "", array()).otherwise(validated)

    def whole_records(self, body: Column) -> Column:
        """Return each record's sorted ``keys`` and the full ``record`` as a JSON string."""

        def build_record(fields: Column, tagged_json: Column) -> Column:
            keys = sort_array(transform(map_keys(fields), _untag_value))
            return struct(keys.alias("keys"), _untag_json(tagged_json).alias("record"))

        return zip_with(
            self.records(body), _parse_json_elements(body, "string"), build_record
        )

    def texts(self, record: Column, columns: Columns) -> list[Column]:
        """Extract each column as a string, or null if the field is missing or JSON null."""
        return [
            (_expand_exponent if data_type == "bigint" else _untag_value)(
                record[f"|{name}"]
            )
            for name, data_type in columns.items()
        ]

    def columns(self, body: Column) -> Column:
        """Return each top-level key with its non-null values, or null if the file is malformed."""

        def to_columns(records: Column) -> Column:
            def build_column(name: Column) -> Column:
                values = transform(records, lambda record: _untag_value(record[name]))
                return _column_struct(_untag_value(name), F.filter(values, isnotnull))

            names = array_distinct(flatten(transform(records, map_keys)))
            return transform(names, build_column)

        return evaluate_once(self.records(body), to_columns)


def _column_struct(name: Column, values: Column) -> Column:
    return struct(name.alias("column_name"), values.alias("texts"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _parse_json_elements(body: Column, data_type: str) -> Column:
    """Parse a JSON array or single value into an array of tagged elements, or null if invalid."""

    def parse_tagged(tagged: Column) -> Column:
        is_array = tagged.rlike(r"\A\s*\[")
        json_array = when(is_array, tagged).otherwise(
            concat(lit("["), tagged, lit("]"))
        )
        # Spark stops reading after the first JSON value. Wrap the body in an array ending with an
        # untagged EOF marker so that trailing content is an error rather than silently dropped.
        wrapped = concat(lit("["), json_array, lit(f",[{_EOF_MARKER}]]"))

        def unwrap_if_valid(parsed: Column) -> Column:
            marker = get(get(parsed, 1), 0)
            has_eof = (
                marker if data_type == "string" else to_json(marker)
            ) == _EOF_MARKER
            return when(
                has_eof & (is_array | (size(get(parsed, 0)) == 1)), get(parsed, 0)
            )

        # from_json can return partial results, whereas json_array_length rejects any syntax error.
        parsed = from_json(
            wrapped, f"array<array<{data_type}>>", {"maxStringLen": str(2**31 - 1)}
        )
        return when(
            json_array_length(wrapped) == 2, evaluate_once(parsed, unwrap_if_valid)
        )

    tagged_body = regexp_replace(body, _SCALAR, '"$2|$1"')
    return when(body.rlike(_JSON_TOKENS), evaluate_once(tagged_body, parse_tagged))


def _untag_value(value: Column) -> Column:
    """Strip type tags from a key or value, returning string content or, otherwise, JSON text."""
    return (
        when(value.startswith("|"), substr(value, lit(2)))
        .when(value.endswith("|"), rtrim(value, lit("|")))
        .otherwise(_untag_json(value))
    )


def _untag_json(tagged_json: Column) -> Column:
    return regexp_replace(tagged_json, _TAGGED_SCALAR, "$1$2$3")


def _expand_exponent(value: Column) -> Column:
    """Expand scientific notation, which is allowed in JSON numbers but not in numeric strings."""
    text = _untag_value(value)
    is_short, is_long = (
        value.rlike(rf"\A[^|]*[eE][+-]?\d{n}\|\z") for n in ("{1,3}", "{4,}")
    )
    # Cast through double for long exponents, since a decimal would expand all the zeros.
    number = when(is_short, text).when(is_long, text.try_cast("double").cast("string"))
    return coalesce(number.try_cast("decimal(38,0)").cast("string"), text)
