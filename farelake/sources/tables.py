"""Load input tables from a data folder with one ``<name>.parquet`` file or folder per table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources import schemas
from farelake.sources.files import list_files, deduplicate_files_by_schema
from farelake.sources.formats import read_table
from farelake.sources.inline import to_struct_type


class SchemaConflictError(ValueError):
    """Raised when stored data does not match the declared schema."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a known table with its declared schema, which avoids reading file footers."""
    return read_table(
        spark, get_table_path(data_dir, name), schema=schemas.TABLE_SCHEMAS[name]
    )


def load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with the schema inferred from its files."""
    return read_table(spark, get_table_path(data_dir, name))


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet with a declared schema, dropping undeclared columns.

    Spark would fill a missing column with nulls and detect a type mismatch only inside a task.
    Either problem in any file raises an error here, naming the file and all conflicting columns.
    """
    expected_schema = to_struct_type(schema)
    for (file_path,) in deduplicate_files_by_schema(
        list_files(spark, path)
    ).toLocalIterator():
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path)
        actual_types = {
            name.lower(): dtype
            for name, dtype in read_table(spark, escaped_path).dtypes
        }
        conflicts = [
            f"{field.name} is declared {field.dataType.simpleString()} but is {actual_type}"
            for field in expected_schema
            if (actual_type := actual_types.get(field.name.lower(), "absent"))
            != field.dataType.simpleString()
        ]
        if conflicts:
            raise SchemaConflictError(f"{file_path}: {'; '.join(conflicts)}")
    return read_table(spark, path, schema=expected_schema)
