"""Staged files as one row per file, read from a landing directory or a Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, lit, substr, substring_index
from pyspark.sql.streaming import DataStreamReader

from tillhouse.files import Folder

FILE_COLUMNS = {
    "file_path": "string",
    "stage_name": "string",
    "landed_at": "timestamp_ntz",
    "body": "string",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, folder: str, stages: Sequence[str] = ()
) -> DataFrame:
    """Recursively read UTF-8 files under ``<folder>/<stage name>/``, defaulting to all stages."""
    pattern = f"{folder}/{{{','.join(stages)}}}" if stages else folder
    files_df = reader.load(
        pattern, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    prefix = Folder(files_df.sparkSession, folder).path + "/"
    relative_path = substr("path", lit(len(prefix) + 1))
    return files_df.select(
        relative_path.alias("file_path"),
        substring_index(relative_path, "/", 1).alias("stage_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def ensure_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition across all cores when there are fewer input files than cores.

    Parsing costs far more than shuffling the text. Inputs with enough files aren't shuffled.
    Streams and their micro-batches report no input files and keep their scan partitioning.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    # Count on the JVM side to avoid fetching potentially millions of file names one by one.
    if files_df.isStreaming or not 0 < len(files_df._jdf.inputFiles()) < num_cores:
        return files_df
    return files_df.repartition(num_cores, "file_path")
