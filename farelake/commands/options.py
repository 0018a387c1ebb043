"""Shared CLI options and the decorator for declaring commands."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from farelake.sources.lake import Lake
from farelake.streaming.application import AVAILABLE_NOW, Pace
from farelake.streaming.joins import DEFAULT_SALT_BUCKETS

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]


class Command(NamedTuple):
    """A CLI command: its name, the job it runs and the ``OPTIONS`` keys it accepts."""

    name: str
    job: Job
    options: Sequence[str]


def command(*options: str) -> Callable[[Job], Command]:
    """Expose a function as a CLI command named after it, with its docstring as the help text."""
    return lambda job: Command(job.__name__.replace("_", "-"), job, options)


def get_output_lake(args: Arguments) -> Lake:
    """Return the lake specified by ``--output`` and ``--format``."""
    return Lake(args.output, args.format)


def key_and_value(text: str) -> tuple[str, str]:
    """Split ``KEY=VALUE`` at the first equals sign."""
    key, value = text.split("=", 1)
    return key, value


def _key_value_option(help_text: str, metavar: str = "KEY=VALUE") -> dict:
    repeatable = {"action": "append", "default": []}
    return {**repeatable, "type": key_and_value, "metavar": metavar, "help": help_text}


def _column_list_option(help_text: str) -> dict:
    return {"nargs": "+", "default": [], "metavar": "COLUMN", "help": help_text}


_TOPIC_OPTION = {
    "required": True,
    "help": "kafka://host:port/topic or an archive of Parquet files",
}

OPTIONS = {
    # Spark session
    "--master": {"help": "leave out under spark-submit"},
    "--conf": _key_value_option("a Spark setting"),
    # Table input and output
    "--input": {"required": True, "help": "the file or folder to read"},
    "--input-format": {"default": "parquet", "help": "format of the tables read"},
    "--input-option": _key_value_option(
        "for the reader; CSV with line breaks in cells needs multiLine=true"
    ),
    "--output": {
        "required": True,
        "help": "the lake, in which each table has its own folder",
    },
    "--format": {"default": "parquet", "help": "format of the written tables"},
    "--save-to": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
    # Trips and ratings
    "--trips": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files, folders or globs",
    },
    "--zones": {"required": True, "help": "Parquet, or a .csv file with header"},
    "--run-date": {"type": date.fromisoformat, "help": "today (UTC) if absent"},
    "--delivery": {
        "help": "tells the loads of one run date apart; by default their files do"
    },
    "--config": {
        "required": True,
        "help": "JSON file with the paths and the table format",
    },
    # Event logs
    "--as-table": {
        "action": "store_true",
        "help": "the input is a Parquet table of log lines",
    },
    # Streaming
    "--rides": _TOPIC_OPTION,
    "--customers": _TOPIC_OPTION,
    "--drivers": _TOPIC_OPTION,
    "--messages": _TOPIC_OPTION,
    "--source-option": _key_value_option(
        "for reading the topics, such as maxOffsetsPerTrigger"
    ),
    "--every": {
        "type": Pace.every,
        "default": AVAILABLE_NOW,
        "help": "keep running, e.g. '10 seconds'",
    },
    "--quarantine": {"action": "store_true", "help": "set unusable messages aside"},
    "--topic": {
        "required": True,
        "help": "the topic's name; its subject is <name>-value",
    },
    "--registry": {"required": True, "help": "Parquet table of the registered schemas"},
    "--sink": {"default": "console", "help": "any Spark streaming sink"},
    "--sink-option": _key_value_option("for the sink, such as truncate=false"),
    "--low-latency": {
        "action": "store_true",
        "help": "continuous processing where possible",
    },
    "--span-minutes": {
        "type": int,
        "default": 60,
        "help": "how old a driver message may be",
    },
    "--spread": {
        "type": int,
        "default": DEFAULT_SALT_BUCKETS,
        "help": "ways to divide each id's rides",
    },
    "--split": _key_value_option(
        "divide the rides of a very busy id further", "ID=WAYS"
    ),
    # Constraints and metrics
    "--metric": _key_value_option(
        "a metric and its column, such as Mean=stars or Size=", "NAME=COLUMN"
    ),
    "--where": {
        "default": "true",
        "help": "a SQL condition for the rows to learn from",
    },
    "--suite": {"help": "the constraints that the command 'suggest' has stored"},
    "--complete": _column_list_option("columns without nulls"),
    "--unique": _column_list_option("columns without repeats"),
    "--non-negative": _column_list_option("columns without values below 0"),
    "--satisfies": _key_value_option(
        "a condition for the rows with a value in the column", "COLUMN=SQL"
    ),
    # Queries
    "name": {"help": "one of the queries listed below"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--set": _key_value_option(
        "a parameter of the query; lists are separated by commas", "NAME=VALUE"
    ),
    "statement": {"help": "SQL that names the tables as <schema>.<table>"},
    "--schema": {
        "default": "lake",
        "help": "the catalog schema to register the tables in",
    },
    "--tables": {
        "required": True,
        "nargs": "+",
        "help": "table folders in the input folder",
    },
}
