"""Row-by-row, pure Python reference implementations of rules that are hard to express in SQL."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support.folders import InputFolder
from tillhouse.entities import DEVICE_EVENT, ENTITIES, EXPENSE, Entity

csv.field_size_limit(2**30)

NULL_MARKERS = {
    "sale": [""],
    "campaign": [""],
    "expense": ["", "NULL"],
    "revenue": ["", "NULL"],
    "device": ["", "NULL", "\\N"],
}
JSON_STAGES = ("store", "review", "attendance", "device_event")
ENTITY_BY_STAGE = {
    e.name: e for e in ENTITIES if e.name in (*NULL_MARKERS, *JSON_STAGES)
}


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_json_objects(body: str, **options) -> list[dict] | None:
    """Parse a JSON file into a list of objects, or return None if it is unreadable."""
    try:
        document = json.loads(body, **options) if body else []
    except ValueError:
        return None
    objects = document if isinstance(document, list) else [document]
    return objects if all(isinstance(item, dict) for item in objects) else None


def parse_csv(stage: str, body: str) -> tuple[list[str], list[list[str | None]]]:
    """Parse a CSV file into its header and records."""
    if stage == "revenue":
        lines = [line.split(",") if line else [] for line in re.split("\r?\n", body)]
    else:
        # Escape lone carriage returns, which csv.reader would treat as line endings.
        escaped = io.StringIO(re.sub("\r(?!\n)", "\ue000", body), newline="")
        lines = [
            [field.replace("\ue000", "\r") for field in line]
            for line in csv.reader(escaped)
        ]
    null_markers = NULL_MARKERS[stage]
    records = [
        [None if f in null_markers else f for f in line] for line in lines[1:] if line
    ]
    return (lines[0] or [""]) if lines else [], records


def converted(value, kind: str):
    """Cast a field to its column's data type, raising ValueError if the cast fails."""
    if value is None or kind == "string":
        return value
    patterns = {
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    }
    is_number = isinstance(value, JsonNumber) and kind not in patterns
    pattern = patterns.get(kind, r"[+-]?\d+(\.\d+)?")
    if not is_number and not (
        isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
    ):
        raise ValueError(value)
    if kind == "date":
        return date.fromisoformat(value)
    if kind == "timestamp_ntz":
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    if kind == "double":
        return float(value)
    rounded = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
    if not -(2**63) <= rounded < 2**63:
        raise ValueError(value)
    return rounded


def parse_typed_records(entity: Entity, body: str) -> list[tuple | None] | None:
    """Return typed raw rows (None for each malformed record), or None if the file is unreadable."""
    num_columns = len(entity.raw_columns)
    if entity.name in JSON_STAGES:
        objects = parse_json_objects(body, parse_int=JsonNumber, parse_float=JsonNumber)
        if objects is None:
            return None
        field_names = [
            name.replace("date_atten", "date") for name in entity.raw_columns
        ]
        records = [[item.get(name) for name in field_names] for item in objects]
    else:
        records = [
            record + [None] * num_columns for record in parse_csv(entity.name, body)[1]
        ]

    def try_cast_record(record: list) -> tuple | None:
        try:
            return tuple(map(converted, record, entity.raw_columns.values()))
        except ValueError:
            return None

    return [try_cast_record(record) for record in records]


def load_rows(entity: Entity, files: list[dict]) -> list[tuple]:
    rows = []
    for file in files:
        if file["stage_name"] == entity.name:
            records = parse_typed_records(entity, file["body"]) or []
            if entity is DEVICE_EVENT or None not in records:
                rows += filter(None, records)
    return rows


def file_report(file: dict) -> tuple:
    entity = ENTITY_BY_STAGE[file["stage_name"]]
    records = parse_typed_records(entity, file["body"])
    num_loadable = len(load_rows(entity, [file]))
    if not records:
        return (
            file["file_path"],
            entity.name,
            "unreadable" if records is None else "empty",
            0,
            0,
            0,
        )
    status = {0: "failed", len(records): "ok"}.get(num_loadable, "partial")
    return (
        file["file_path"],
        entity.name,
        status,
        len(records),
        records.count(None),
        num_loadable,
    )


def infer_columns(files: list[dict]) -> list[tuple]:
    file_counts = Counter()
    for file in files:
        stage, columns = file["stage_name"], defaultdict(list)
        if stage in JSON_STAGES:
            objects = parse_json_objects(
                file["body"], parse_int=JsonNumber, parse_float=JsonNumber
            )
            for item in objects or []:
                for name, value in item.items():
                    columns[name].append(value)
        elif stage in NULL_MARKERS:
            header, records = parse_csv(stage, file["body"])
            for record in records:
                for name in set(header):
                    columns[name].append(
                        (record + [None] * len(header))[header.index(name)]
                    )
        file_counts.update(
            (stage, name, _infer_type(values)) for name, values in columns.items()
        )
    return [(*column, count) for column, count in file_counts.items()]


def _infer_type(values: list) -> str:
    def can_cast(value, kind: str) -> bool:
        try:
            return isinstance(value, str) and converted(str(value), kind) is not None
        except ValueError:
            return False

    values = [value for value in values if value is not None]
    if not values:
        return "unknown"
    if all(can_cast(value, "double") and "." not in value for value in values):
        return "bigint"
    for kind in ("double", "date", "timestamp_ntz"):
        if all(can_cast(value, kind) for value in values):
            return kind.removesuffix("_ntz")
    return "string"


def merge_folder_changes(entity: Entity, folder: InputFolder) -> list[tuple]:
    return merge_change_sets(entity, folder.raw(entity), folder.changes(entity))


def merge_change_sets(
    entity: Entity, seed_rows: list[tuple], changes: list[tuple]
) -> list[tuple]:
    """Apply the change sets in batch order and return the final expense or revenue rows."""
    if entity is EXPENSE:
        clean, date_index, amount_index, tiebreak_indices = (
            _clean_expense,
            4,
            3,
            (1, 2, 5),
        )
        seed_rows = [row for row in seed_rows if None not in (row[0], *row[3:])]
        changes = [c for c in changes if None not in (c[3][0], c[3][3])]
    else:
        clean, date_index, amount_index, tiebreak_indices = _clean_revenue, 3, 2, (1, 4)

    def sort_key(row: tuple) -> tuple:
        tiebreakers = [(row[i] is None, row[i] or "") for i in tiebreak_indices]
        return (
            -(row[date_index].toordinal() if row[date_index] else 0),
            -row[amount_index],
            tiebreakers,
        )

    table = list(map(clean, seed_rows))
    for batch_no in sorted({change[0] for change in changes}):
        batch = [
            (action, is_update, clean(row))
            for n, action, is_update, row in changes
            if n == batch_no
        ]
        deleted_keys = {
            row[0]
            for action, is_update, row in batch
            if action == "DELETE" or is_update
        } - {None}
        table = [row for row in table if row[0] not in deleted_keys]
        existing_keys = {row[0] for row in table}
        for row in sorted(
            (row for action, _, row in batch if action == "INSERT"), key=sort_key
        ):
            if row[0] is None or row[0] not in existing_keys:
                table.append(row)
                existing_keys.add(row[0])
    return table


def _clean_expense(row: tuple) -> tuple:
    return (*row[:3], min(row[3], 5000), *row[4:])


def _clean_revenue(row: tuple) -> tuple:
    amount_text = (row[2] or "").strip(" ")
    try:
        amount = (
            min(float(amount_text), 10000.0)
            if set(amount_text) <= set("0123456789+-.eE")
            else 0.0
        )
    except ValueError:
        amount = 0.0
    return (*row[:2], amount, *row[3:])


def apply_raw_changes(entity: Entity, folder: InputFolder) -> list[tuple]:
    """Return the raw rows that remain after applying all changes."""
    row_counts = Counter(folder.raw(entity))
    for _, action, _, row_image in folder.changes(entity):
        row_counts[row_image] += 1 if action == "INSERT" else -1
    return list(row_counts.elements())


def populate_raw_tables(source: InputFolder, target: InputFolder) -> InputFolder:
    """Populate an empty target's raw tables from the source's raw tables and landed files."""
    files = source.files()
    for entity in ENTITIES:
        target.add_raw(entity, source.raw(entity) + load_rows(entity, files))
    return target
