import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENT_COLUMNS

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "key",
    "start",
    "bytes",
    "row",
    "score",
    "shard",
    "slot",
    "spans",
    "version",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds documents from texts or row tuples, with conflicting columns."""

    def build(rows: list, columns=DOCUMENT_COLUMNS) -> DataFrame:
        rows_with_ids = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return with_conflicting_columns(frame(rows_with_ids, columns).coalesce(3))

    return build


@pytest.fixture(scope="session")
def embeddings(spark):
    """Return a factory that builds (id, vector, label) DataFrames with conflicting columns."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )

    def build(rows: list[tuple]) -> DataFrame:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))

    return build
