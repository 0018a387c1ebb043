"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import random
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.sources import schemas
from farelake.sources.inline import to_struct_type, create_inline_table
from farelake.sources.lake import Lake
from farelake.sources.tables import get_table_path

NAN, INFINITY = float("nan"), float("inf")


class SampleData:
    """A data directory whose Parquet tables are exposed as DuckDB views."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(get_table_path(self.folder, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.database.read_parquet(str(files)).create_view(name)

    @classmethod
    def of(cls, data_dir, **tables):
        """Write lists of dicts as Parquet tables and open them; missing columns are null."""
        for name, records in tables.items():
            schema = to_arrow_schema(to_struct_type(schemas.TABLE_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(records, schema), get_table_path(data_dir, name)
            )
        return cls(data_dir)

    def query(self, sql):
        return self.database.sql(sql).to_arrow_table()

    def records(self, table_name):
        return self.query(f"FROM {table_name}").to_pylist()

    def check(self, df, sql):
        """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
        actual, expected = df.toArrow(), self.query(sql)
        assert actual.column_names == expected.column_names
        assert_same_rows(arrow_rows(actual), arrow_rows(expected))


@dataclass(frozen=True)
class FailingLake(Lake):
    """A Lake that simulates write failures; ``failures`` holds the remaining count per table."""

    failures: Counter = field(default_factory=Counter)

    def path(self, name):
        if self.failures[name] > 0:
            self.failures[name] -= 1
            raise OSError(f"storage for {name} is unavailable")
        return super().path(name)


def make_edge_case_records(count, **choices):
    """Sample records from per-field edge-case values, then append duplicates of the first three."""
    rng = random.Random(count)
    records = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return records + records[:3]


def make_special_char_texts(count):
    """Generate short random strings from characters that text formats treat specially."""
    rng, alphabet = (
        random.Random(count),
        '"",,\\\n\r\t\0 #\'aé\N{BYTE ORDER MARK}\N{NEL}',
    )
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(count)]


def query_name(parameter):
    """Return the pytest parameter ID for a query function or SQL string."""
    return getattr(parameter, "__name__", "sql")


def parse_strict_json(text):
    """Parse standard JSON, returning ``None`` for invalid input, including NaN and Infinity."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def json_records(body):
    """Return a list of objects from a top-level JSON array or single object, otherwise ``None``."""
    parsed = parse_strict_json(body)
    if isinstance(parsed, list):
        return [item for item in parsed if isinstance(item, dict)]
    return [parsed] if isinstance(parsed, dict) else None


def make_table(spark, schema, *records):
    """Create a DataFrame from dicts; missing columns are null."""
    column_names = to_struct_type(schema).names
    assert all(set(record) <= set(column_names) for record in records)
    return create_inline_table(
        spark, [[record.get(n) for n in column_names] for record in records], schema
    )


def arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(arrow_rows(df.toArrow()), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, tolerating float differences from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        if isinstance(value, datetime) and value.tzinfo:
            return 1, value.astimezone(UTC)
        if isinstance(value, (list, dict)):
            return 1, repr(value)
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs
