"""Working folders on shared cluster storage."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.session import is_local, session_settings
from farelake.sources.formats import write_table
from farelake.sources.storage import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RUN_FOLDER_SETTING = "farelake.runFolder"

# Once a DataFrame is materialized, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Writes a DataFrame with any given Parquet writer options and returns the materialized copy.
Materializer = Callable[..., DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def _get_working_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(RUN_FOLDER_SETTING, None)
        or f"{get_checkpoint_dir(spark)}/farelake"
    )


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared working folder."""
    return f"{_get_working_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and return the stored copy, which survives executor loss."""
    return _write_with_shuffle_cleanup(df, new_temp_path(df.sparkSession, label))


def _write_with_shuffle_cleanup(df: DataFrame, path: str, **options: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(df, path, **options)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    counter = itertools.count()
    with temporary_folder(spark, _get_working_root(spark), label) as folder:
        yield lambda df, **options: _write_with_shuffle_cleanup(
            df, f"{folder}/{next(counter)}", **options
        )


@contextmanager
def run_folder(spark: SparkSession) -> Iterator[None]:
    """Place all working folders created in this context under one root and delete it on exit."""
    with (
        temporary_folder(spark, _get_working_root(spark), "run") as folder,
        session_settings(spark, {RUN_FOLDER_SETTING: folder}),
    ):
        yield
