"""Read and write named tables that share a root folder and storage format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources import formats, storage
from farelake.sources.inline import create_empty_table


@dataclass(frozen=True)
class Lake:
    """Storage location for a job's output tables and restart checkpoints."""

    root: str
    table_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.root.rstrip('/')}/{name}"

    def progress_path(self, name: str) -> str:
        """Return the checkpoint path for ``name``, located outside the table folders."""
        return self.path(f"_progress/{name}")

    def read(
        self, spark: SparkSession, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist and ``schema`` is given, return an empty DataFrame."""
        if schema is not None and not storage.exists(spark, self.path(name)):
            return create_empty_table(spark, schema)
        return formats.read_written_table(
            spark, self.path(name), self.table_format, schema
        )

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table and return the stored table."""
        path = self.path(name)
        return formats.write_table(
            df, path, self.table_format, partition_by=partition_by
        )

    def add_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Add or replace whole partitions idempotently and return the stored table."""
        return formats.add_partitions(
            df, self.path(name), partition_by, self.table_format
        )

    def replace_where(
        self, name: str, df: DataFrame, partition_by: Sequence[str], condition: str
    ) -> DataFrame:
        """Overwrite the partitions matching a SQL condition, including those with no new rows.

        Intended for a small number of partitions.
        """
        path = self.path(name)
        if not storage.exists(df.sparkSession, path):
            return formats.add_partitions(df, path, partition_by, self.table_format)
        return formats.replace_partitions(
            df, path, partition_by, condition, self.table_format
        )
