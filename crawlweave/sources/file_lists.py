"""File listing and file-level pruning for file sources."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql

# Identifies a row's source file. Changes when the file is rewritten.
FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the file_id, uri and size of each non-empty file in ``paths``, without opening any."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return files_df.select(
        *sql.to_aliased_columns(
            file_id=FILE_ID, uri="_metadata.file_path", size="length"
        )
    )


def filter_by_file_ids(df: DataFrame, file_ids: Iterable[int]) -> DataFrame:
    """Filter a file source to rows from the given files. Spark prunes the other files from the scan."""
    id_literals = ", ".join(f"{file_id}L" for file_id in file_ids)
    return df.filter(f"{FILE_ID} IN ({id_literals})" if id_literals else "false")
