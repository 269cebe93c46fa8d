"""Reference DuckDB SQL that defines the expected query results for tests.

Each file is named after its query and is written for clarity over speed, using joins and sorts
that the Spark job avoids. A ``{{name}}`` placeholder inlines another file as a subquery.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_standalone_sql(name: str) -> str:
    """Return the query's SQL over the input tables, with placeholders expanded recursively."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{get_standalone_sql(match[1])})", sql
    )
