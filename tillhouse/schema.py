"""Helpers for schemas defined as a mapping from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def sql_text(value: str) -> str:
    """Escape and quote a SQL string literal, for statements that can't bind parameters."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
