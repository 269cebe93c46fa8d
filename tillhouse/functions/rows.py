"""Row-level expressions that combine multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from tillhouse.schema import Columns

# Set explicitly so that fingerprints don't depend on the session configuration.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this accepts NaN."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names) or "true")


def fingerprint(schema: Columns) -> Column:
    """Return the MD5 hash of the row's non-null columns, serialized as JSON with sorted keys."""
    return expr(fingerprint_sql(schema, {}))


def fingerprint_sql(schema: Columns, column_mapping: Mapping[str, str]) -> str:
    """Build the SQL for :func:`fingerprint`, resolving renamed columns via ``column_mapping``."""

    def format_field(name: str) -> str:
        # Adding zero normalizes -0.0 to 0.0, since rows that compare equal must have the same hash.
        zero_suffix = " + 0D" if schema[name] == "double" else ""
        return f"'{name}', `{column_mapping.get(name, name)}`{zero_suffix}"

    fields_sql = ", ".join(map(format_field, sorted(schema)))
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _JSON_OPTIONS.items()
    )
    return f"md5(to_json(named_struct({fields_sql}), map({options_sql})))"
