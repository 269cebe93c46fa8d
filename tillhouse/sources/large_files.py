"""Read staged files too large for one task in splits, using Spark's CSV and JSON sources.

Type conversion matches the whole-file parser. Since no task sees a whole file, rejecting one
requires a per-file aggregation and an anti join against the rejected paths.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    replace,
    struct,
    unix_micros,
    url_decode,
    when,
    zeroifnull,
)

from tillhouse.entities import Entity
from tillhouse.operators.bags import union_all
from tillhouse.operators.joins import look_up, with_keys, without_keys
from tillhouse.schema import to_ddl
from tillhouse.session import materialize
from tillhouse.sources.formats import CsvFormat
from tillhouse.sources.stages import STAGES, Parser, Stage, verdicts


def list_large_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path`` and ``modified`` for each file at or under a path, without opening it."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path AS file_path", "unix_micros(modificationTime) AS modified"
    )


def large_file_parser(path: str, multi_line: bool = False) -> Parser:
    """Create a parser for the CSV or JSON Lines files listed under a path.

    A CSV file with line breaks in quoted fields isn't splittable and is streamed through one task.
    Such files are detected by lines with an odd quote count; a file with unbalanced quotes is
    marked unreadable. Set ``multi_line`` for JSON records that span multiple lines.
    """
    return Parser(partial(_parse, path, multi_line), _file_report, _loadable_rows)


def _parse(
    path: str, multi_line: bool, entity: Entity, files_df: DataFrame
) -> DataFrame:
    """Return one row per record with ``is_good``, plus one row per file with ``readable``."""
    stage = STAGES[entity]
    spark = files_df.sparkSession
    files_df = materialize(files_df, "large-files").withColumn("odd_lines", lit(0))
    if isinstance(stage.format, CsvFormat) and stage.format.quoted:
        lines_df = _filter_to_files(
            spark.read.text(path, recursiveFileLookup=True), files_df
        )
        unbalanced_df = lines_df.filter(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        )
        counts_df = look_up(
            files_df, unbalanced_df.groupBy("file_path").count(), ["file_path"]
        )
        files_df = materialize(
            counts_df.withColumn("odd_lines", zeroifnull("count")), "large-files"
        )

    is_readable = col("odd_lines") % 2 == 0
    is_multiline = (col("odd_lines") > 0) | multi_line
    records_df = union_all(
        _read_records(
            stage,
            spark.read.option("multiLine", enabled),
            path,
            files_df.filter(is_readable & predicate),
        )
        for enabled, predicate in ((False, ~is_multiline), (True, is_multiline))
    )
    typed_df = records_df.withColumn("pair", stage.converted(col("texts"))).select(
        "file_path",
        (stage.is_good(col("pair")) & ~col("broken")).alias("is_good"),
        "pair.row.*",
    )
    file_status_df = files_df.select("file_path", is_readable.alias("readable"))
    return union_all([typed_df, file_status_df]).withColumn(
        "stage_name", lit(entity.name)
    )


def _read_records(
    stage: Stage, reader: DataFrameReader, path: str, files_df: DataFrame
) -> DataFrame:
    """Read each record's file path, raw values (``texts``) and corrupt JSON flag (``broken``)."""
    source_names = {
        name: stage.file_names.get(name, name) for name in stage.entity.raw_columns
    }
    string_columns = dict.fromkeys(source_names.values(), "string")
    reader = reader.option("recursiveFileLookup", True)
    if isinstance(stage.format, CsvFormat):
        quote = '"' if stage.format.quoted else ""
        records_df = reader.csv(
            path, to_ddl(string_columns), header=True, quote=quote, escape='"'
        )
        raw_values = {
            name: stage.format.unless_null_marker(col(name)) for name in source_names
        }
        is_corrupt = lit(False)
    else:
        schema = to_ddl(string_columns | {"broken_text": "string"})
        options = {
            "columnNameOfCorruptRecord": "broken_text",
            "allowSingleQuotes": False,
        }
        records_df = reader.json(path, schema, **options)
        raw_values = {
            name: col(source_name) for name, source_name in source_names.items()
        }
        is_corrupt = col("broken_text").isNotNull()
    return _filter_to_files(records_df, files_df).select(
        "file_path",
        struct([value.alias(name) for name, value in raw_values.items()]).alias(
            "texts"
        ),
        is_corrupt.alias("broken"),
    )


def _filter_to_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter a directory scan to rows from the listed files and add their ``file_path``."""
    # Spark pushes this filter down to the file listing, so files outside the range aren't opened.
    start, end = files_df.agg(F.min("modified"), F.max("modified")).first()
    in_range = unix_micros("_metadata.file_modification_time").between(
        lit(start), lit(end)
    )
    return with_keys(
        df.filter(in_range).withColumn("file_path", _decoded_file_path()),
        files_df,
        ["file_path"],
    )


def _decoded_file_path() -> Column:
    """Decode a scan's percent-encoded path to match the unencoded paths in a file listing."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _file_report(parsed: DataFrame) -> DataFrame:
    record_count = when(bool_and("readable"), count("is_good")).alias("found")
    grouped_by_file = parsed.groupBy("file_path", "stage_name")
    return verdicts(
        grouped_by_file.agg(record_count, count_if("is_good").alias("good"))
    )


def _loadable_rows(parsed: DataFrame) -> DataFrame:
    rejected_df = materialize(
        _file_report(parsed).filter("loadable_rows = 0"), "refused-files"
    )
    accepted_df = without_keys(parsed.filter("is_good"), rejected_df, ["file_path"])
    return accepted_df.drop("file_path", "stage_name", "is_good", "readable")
