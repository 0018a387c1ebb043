"""Expressions for parsing a column of whole CSV files, each with its own header.

Spark's CSV reader assumes one header for all files, and ``from_csv`` parses a single record with a
known column count, so the splitting is done here. Quoting applies only at the start of a cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive, so matching never backtracks, even on large or malformed files.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_csv_records(content: Column) -> Column:
    """Split a file into records, header included. Skip empty lines and keep quoted line breaks."""
    pattern = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
    without_bom = ltrim(content, lit(BYTE_ORDER_MARK))
    return array_remove(regexp_extract_all(without_bom, lit(pattern)), "")


def split_csv_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"))


def unquote_cell(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    unquoted = regexp_replace(cell, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def normalize_header(record: Column) -> Column:
    """Trim and lowercase header names, replace spaces with underscores and remove parentheses."""
    return transform(
        split_csv_cells(record),
        lambda cell: translate(
            lower(btrim(unquote_cell(cell), lit(" \t\r\n"))), " ()", "_"
        ),
    )
