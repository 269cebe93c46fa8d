"""Helpers for reading and writing input folders without Spark."""

import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import CHANGING_ENTITIES, ENTITIES, Entity
from tillhouse.sources.changes import FEED_COLUMNS
from tillhouse.sources.inputs import CHANGE_FEED, LANDED_FILES
from tillhouse.sources.landing import FILE_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# DuckDB widens integer sums to hugeint, whereas Spark keeps bigint.
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def to_arrow_fields(columns) -> list[pa.Field]:
    return [
        pa.field(name, _ARROW_TYPES[dtype])
        for name, dtype in columns.items()
        if dtype in _ARROW_TYPES
    ]


_IMAGE_FIELDS = [
    pa.field(e.name, pa.struct(to_arrow_fields(e.raw_columns)))
    for e in CHANGING_ENTITIES
]
_SCHEMAS = {
    e.raw_table: pa.schema(to_arrow_fields(e.raw_columns)) for e in ENTITIES
} | {
    CHANGE_FEED: pa.schema(to_arrow_fields(FEED_COLUMNS) + _IMAGE_FIELDS),
    LANDED_FILES: pa.schema(to_arrow_fields(FILE_COLUMNS)),
}


class InputFolder:
    def __init__(self, root: Path):
        self.root, self.path = root, str(root)

    @classmethod
    def create(cls, root: Path) -> "InputFolder":
        """Create a folder with every input table initialized as empty."""
        folder = cls(root)
        for table in _SCHEMAS:
            folder.add(table, [])
        return folder

    def add(self, table: str, rows: Iterable[dict]) -> None:
        """Append a Parquet file to a table. Streams read files in the order they were added."""
        table_dir = self.root / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        temp_path = table_dir / "_unfinished"
        pq.write_table(pa.Table.from_pylist(list(rows), _SCHEMAS[table]), temp_path)
        mtime = self.root.stat().st_mtime + part_index
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(table_dir / f"part-{part_index:04d}.parquet")

    def add_raw(self, entity: Entity, rows: Iterable[tuple]) -> None:
        self.add(entity.raw_table, [dict(zip(entity.raw_columns, row)) for row in rows])

    def add_changes(self, entity: Entity, changes: Iterable[tuple]) -> None:
        """Append (batch_no, change_action, is_update, row_image) tuples to the change feed."""
        self.add(
            CHANGE_FEED, [make_change_feed_row(entity, *change) for change in changes]
        )

    def land(
        self, bodies_by_path: dict[str, str], at: datetime = datetime(2025, 1, 2)
    ) -> None:
        """Add files to the landed files table. The first segment of each path is the stage name."""
        rows = [
            {
                "file_path": path,
                "stage_name": path.split("/")[0],
                "landed_at": at,
                "body": body,
            }
            for path, body in bodies_by_path.items()
        ]
        self.add(LANDED_FILES, rows)

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.root / f"{table}.parquet").to_pylist()

    def raw(self, entity: Entity) -> list[tuple]:
        return [
            tuple(row[n] for n in entity.raw_columns)
            for row in self.rows(entity.raw_table)
        ]

    def changes(self, entity: Entity) -> list[tuple]:
        return [
            (
                row["batch_no"],
                row["change_action"],
                row["is_update"],
                tuple(
                    (row[entity.name] or {}).get(name) for name in entity.raw_columns
                ),
            )
            for row in self.rows(CHANGE_FEED)
            if row["entity"] == entity.name
        ]

    def files(self) -> list[dict]:
        return self.rows(LANDED_FILES)

    def query(self, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
        """Run SQL in DuckDB and return the result schema (using Spark type names) and rows."""
        with duckdb.connect() as connection:
            for table in _SCHEMAS:
                path = self.root / f"{table}.parquet"
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
            result = connection.execute(sql)
            schema = [
                (name, str(dtype).lower()) for name, dtype, *_ in result.description
            ]
            return [
                (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in schema
            ], result.fetchall()

    def sql(self, sql: str) -> list[tuple]:
        return self.query(sql)[1]


def make_change_feed_row(
    entity: Entity, batch_no: int, action: str, is_update: bool, row_image
) -> dict:
    return {
        "batch_no": batch_no,
        "entity": entity.name,
        "change_action": action,
        "is_update": is_update,
        entity.name: row_image and dict(zip(entity.raw_columns, row_image)),
    }
