"""File listings and metadata as DataFrames, which avoids collecting file lists to the driver."""

import logging
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from farelake.session import get_core_count, pickle_module_by_value

pickle_module_by_value(__name__)

logger = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20

# Number of folder levels to repartition across tasks before listing the rest recursively.
PARALLEL_LISTING_DEPTH = 3


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return ``path``, ``uri``, ``size_bytes`` and ``modified_at`` for each file Spark would read.

    No files are opened. ``uri`` is the path as reported by a scan's ``_metadata`` column.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(paths if isinstance(paths, str) else list(paths)).selectExpr(
        "path",
        "_metadata.file_path AS uri",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


def log_files(files_df: DataFrame, name: str) -> None:
    """Log the file count and the first ``MAX_LOGGED_FILES`` paths."""
    first_files = files_df.select("path").orderBy("path").take(MAX_LOGGED_FILES)
    file_count = (
        len(first_files) if len(first_files) < MAX_LOGGED_FILES else files_df.count()
    )
    logger.info("%s: %d input files", name, file_count)
    for file in first_files:
        logger.info("  %s", file.path)


def count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return ``uri`` and ``row_count`` for each file contributing rows to a file-backed DataFrame."""
    uri = col("_metadata.file_path").alias("uri")
    return df.groupBy(uri).agg(count("*").alias("row_count"))


def deduplicate_files_by_schema(files_df: DataFrame) -> DataFrame:
    """Return one file ``path`` per distinct Parquet footer schema.

    Footers are read on the executors. Files that Arrow cannot open there are always included.
    """

    @arrow_udf("string")
    def read_schemas(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_footer_schema, paths.to_pylist()), pa.string())

    return (
        files_df.groupBy(read_schemas("path"))
        .agg(F.min("path").alias("path"))
        .select("path")
    )


def _read_footer_schema(path: str) -> str:
    try:
        file_system, location = _resolve_filesystem(path)
        # Drop the first line, which is the Python object's repr.
        return str(pq.read_metadata(location, filesystem=file_system).schema).partition(
            "\n"
        )[2]
    except (OSError, pa.ArrowException):
        return path


def arrow_reaches(folder: str) -> bool:
    """Return whether Arrow can list ``folder`` directly. The path must include a URI scheme."""
    try:
        file_system, location = _resolve_filesystem(folder)
        return file_system.get_file_info(location).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, relative to ``folder``, of each zero-byte file (Spark skips these).

    The listing runs on the executors and requires ``arrow_reaches(folder)`` to be true.
    """

    def expand_folders(df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["is_file"])
                for entry in batch.to_pylist():
                    if not entry["is_file"]:
                        children = list(
                            _list_folders_and_empty_files(
                                folder, entry["path"], recursive
                            )
                        )
                        yield pa.RecordBatch.from_pylist(children, batch.schema)

        return df.mapInArrow(list_entries, df.schema)

    entries_df = spark.sql("SELECT '' AS path, false AS is_file")
    for _ in range(PARALLEL_LISTING_DEPTH):
        entries_df = expand_folders(entries_df, recursive=False).repartition(
            get_core_count(spark), "path"
        )
    is_visible = ~col("path").rlike(r"/(\.|_[^/=]*(/|\z))")
    return (
        expand_folders(entries_df, recursive=True)
        .filter(col("is_file") & is_visible)
        .select("path")
    )


def _list_folders_and_empty_files(
    root: str, relative_path: str, recursive: bool
) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(root)
    for entry in file_system.get_file_info(
        fs.FileSelector(location + relative_path, recursive=recursive)
    ):
        if not entry.size:
            yield {"path": entry.path.removeprefix(location), "is_file": entry.is_file}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
