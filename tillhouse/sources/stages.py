"""Stage definitions for each entity's landed files, and parsing of those files into typed rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse import entities
from tillhouse.entities import Entity
from tillhouse.functions.convert import convert
from tillhouse.functions.rows import all_of
from tillhouse.sources.formats import CsvFormat, JsonFormat
from tillhouse.sources.landing import ensure_parallelism

REPORT_COLUMNS = {
    "file_path": "string",
    "stage_name": "string",
    "status": "string",
    "records": "bigint",
    "bad_records": "bigint",
    "loadable_rows": "bigint",
}


@dataclass(frozen=True)
class Stage:
    """File format and parsing rules for one entity.

    Attributes:
        file_names: Maps raw column names to JSON field names where the two differ.
        skips_bad_records: Whether to skip records that fail type conversion. Otherwise one bad
            record fails the whole file.
    """

    entity: Entity
    format: CsvFormat | JsonFormat
    file_names: Mapping[str, str] = field(default_factory=dict)
    skips_bad_records: bool = False

    def owns_file(self) -> Column:
        return col("stage_name") == self.entity.name

    def texts(self) -> Column:
        """Parse a file's ``body`` into an array of records with each raw column as a string."""
        columns = self.entity.raw_columns
        file_schema = {
            self.file_names.get(name, name): dtype for name, dtype in columns.items()
        }

        def to_struct(record: Column) -> Column:
            fields = self.format.texts(record, file_schema)
            return struct([text.alias(name) for name, text in zip(columns, fields)])

        return transform(self.format.records(col("body")), to_struct)

    def rows(self) -> Column:
        """Parse ``body`` into raw rows, with null for bad records. Return null if unreadable."""
        pairs = transform(self.texts(), self.converted)
        return transform(pairs, lambda pair: when(self.is_good(pair), pair["row"]))

    def converted(self, texts: Column) -> Column:
        """Pair a record's ``texts`` with its typed ``row``, in which invalid values are null."""
        columns = self.entity.raw_columns.items()
        row = struct(
            [
                convert(texts[name], "string", dtype).alias(name)
                for name, dtype in columns
            ]
        )
        return struct(texts.alias("texts"), row.alias("row"))

    def is_good(self, pair: Column) -> Column:
        return all_of(self._converts(pair).values())

    def bad_values(self) -> Column:
        """Return the record number, column name and text of each invalid value in ``body``."""

        def get_record_errors(pair: Column, index: Column) -> Column:
            errors = [
                when(~is_valid, struct(index + 1, lit(name), pair["texts"][name]))
                for name, is_valid in self._converts(pair).items()
            ]
            error_schema = "struct<record_no: int, column_name: string, value: string>"
            return F.filter(
                array(*[error.cast(error_schema) for error in errors]), isnotnull
            )

        return flatten(
            transform(transform(self.texts(), self.converted), get_record_errors)
        )

    def _converts(self, pair: Column) -> dict[str, Column]:
        texts, row = pair["texts"], pair["row"]
        typed_cols = [
            name for name, dtype in self.entity.raw_columns.items() if dtype != "string"
        ]
        return {
            name: row[name].isNotNull() | texts[name].isNull() for name in typed_cols
        }


# Each stage's file format, including the null markers used by its source system.
STAGES = {
    stage.entity: stage
    for stage in (
        Stage(entities.SALE, CsvFormat()),
        Stage(entities.CAMPAIGN, CsvFormat()),
        Stage(entities.EXPENSE, CsvFormat(null_markers=("", "NULL"))),
        Stage(entities.REVENUE, CsvFormat(quoted=False, null_markers=("", "NULL"))),
        Stage(entities.DEVICE, CsvFormat(null_markers=("", "NULL", "\\N"))),
        Stage(entities.STORE, JsonFormat()),
        Stage(entities.REVIEW, JsonFormat()),
        Stage(entities.ATTENDANCE, JsonFormat(), file_names={"date_atten": "date"}),
        Stage(entities.DEVICE_EVENT, JsonFormat(), skips_bad_records=True),
    )
}


class Parser(NamedTuple):
    """Load steps: parse the input once, then build the file report and extract the rows."""

    parse: Callable[[Entity, DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


def verdicts(counts_df: DataFrame) -> DataFrame:
    """Derive each file's load status and row counts from its ``found`` and ``good`` counts."""
    total_count = col("found")
    valid_count = col("good")
    status = (
        when(total_count.isNull(), "unreadable")
        .when(total_count == 0, "empty")
        .when(valid_count == total_count, "ok")
        .when(_skips_bad_records() & (valid_count > 0), "partial")
        .otherwise("failed")
    )
    return counts_df.select(
        "file_path",
        "stage_name",
        status.alias("status"),
        zeroifnull(total_count).alias("records"),
        zeroifnull(total_count - valid_count).alias("bad_records"),
        when(status.isin("ok", "partial"), valid_count)
        .otherwise(0)
        .alias("loadable_rows"),
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Build the load report for all stages in a single pass, without loading any data."""

    # Row schemas differ between stages; the report only needs to know which rows are null.
    def flag_valid_rows(stage: Stage) -> Column:
        return transform(stage.rows(), lambda row: when(row.isNotNull(), True))

    return _file_report(
        _filter_known_stages(files_df).withColumn("parsed", _by_stage(flag_valid_rows))
    )


def bad_values(files_df: DataFrame) -> DataFrame:
    """Return each value that fails type conversion and its location, for correction upstream."""
    return _filter_known_stages(files_df).select(
        "file_path", "stage_name", inline(_by_stage(Stage.bad_values))
    )


def _filter_known_stages(files_df: DataFrame) -> DataFrame:
    return ensure_parallelism(
        files_df.filter(col("stage_name").isin([entity.name for entity in STAGES]))
    )


def _by_stage(build_expr: Callable[[Stage], Column]) -> Column:
    return coalesce(
        *[when(stage.owns_file(), build_expr(stage)) for stage in STAGES.values()]
    )


def _skips_bad_records() -> Column:
    stage_names = [
        stage.entity.name for stage in STAGES.values() if stage.skips_bad_records
    ]
    return col("stage_name").isin(stage_names)


def _parse_files(entity: Entity, files_df: DataFrame) -> DataFrame:
    stage = STAGES[entity]
    stage_files_df = ensure_parallelism(files_df.filter(stage.owns_file()))
    return stage_files_df.select(
        "file_path", "stage_name", stage.rows().alias("parsed")
    )


def _file_report(parsed: DataFrame) -> DataFrame:
    counts = {
        "found": array_size("parsed"),
        "good": array_size(array_compact("parsed")),
    }
    return verdicts(
        parsed.withColumns({name: n.cast("bigint") for name, n in counts.items()})
    )


def _loadable_rows(parsed: DataFrame) -> DataFrame:
    is_loadable = _skips_bad_records() | ~exists("parsed", isnull)
    return parsed.select(inline(when(is_loadable, array_compact("parsed"))))


WHOLE_FILE_PARSER = Parser(_parse_files, _file_report, _loadable_rows)
