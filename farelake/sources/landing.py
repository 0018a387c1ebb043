"""Read landing files into a DataFrame of ``path``, ``modified_at`` and ``body``, and filter it."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from farelake.sources import storage
from farelake.sources.files import arrow_reaches, list_empty_files
from farelake.sources.inline import create_inline_table

SOURCE_COLUMNS = ("store", "object_name", "file_format")
LANDING_PATH_PATTERN = r"^landing/([^/]+)/([^/]+)/([^/]+)/[^/]+\z"
PARQUET_PATH_PATTERN = r"/parquet/[^/]+\z|\.parquet\z"

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder``, with its path prefixed by ``landing/``.

    Parquet files are excluded because they are not text; ``loads.load_parquet`` loads them.

    Spark packs many small files into each task. It skips empty files, so those are listed on the
    executors and have no modification time. Spark's own file listing is used only when the
    executors cannot list the file system.
    """
    qualified_path = storage.qualify_path(spark, folder).rstrip("/")
    root = re.sub(_SCHEME_AND_HOST_PATTERN, "", qualified_path)
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    relative_path = substr(
        regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""), lit(len(root) + 1)
    )
    non_empty_df = raw_df.select(
        relative_path.alias("path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("body"),
    )
    if arrow_reaches(qualified_path):
        empty_df = list_empty_files(spark, qualified_path)
    else:
        paths_df = create_inline_table(
            spark, ([unquote(uri)] for uri in raw_df.inputFiles()), "path string"
        )
        empty_df = paths_df.select(relative_path.alias("path")).join(
            non_empty_df, "path", "anti"
        )
    files_df = non_empty_df.unionByName(
        empty_df.withColumn("body", lit("")), allowMissingColumns=True
    )
    text_files_df = files_df.filter(~col("path").rlike(PARQUET_PATH_PATTERN))
    return text_files_df.withColumn("path", concat(lit("landing"), "path"))


def filter_files_by_path(files_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the files in ``paths``; a path with a trailing slash matches everything under it."""
    prefix_conditions = (
        col("path").startswith(path) for path in paths if path.endswith("/")
    )
    exact_paths = [path for path in paths if not path.endswith("/")]
    return files_df.filter(
        reduce(or_, prefix_conditions, col("path").isin(exact_paths))
    )


def filter_files_by_glob(files_df: DataFrame, pattern: str) -> DataFrame:
    """Return the files matching a glob; ``**`` matches slashes, while ``*`` and ``?`` do not."""
    tokens = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(GLOB_TO_REGEX.get(token) or re.escape(token) for token in tokens)
    path = col("path")
    return files_df.filter(path.startswith(tokens[0]) & path.rlike(rf"(?s)^{regex}\z"))


def with_source_columns(files_df: DataFrame) -> DataFrame:
    """Keep files at ``landing/<store>/<object>/<format>/<name>`` and extract ``SOURCE_COLUMNS``."""
    source_columns = {
        name: regexp_extract("path", LANDING_PATH_PATTERN, group)
        for group, name in enumerate(SOURCE_COLUMNS, start=1)
    }
    return files_df.filter(col("path").rlike(LANDING_PATH_PATTERN)).withColumns(
        source_columns
    )
