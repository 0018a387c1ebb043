"""Commands for table analysis: data quality checks, profiling, SQL and built-in queries."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.commands.options import Arguments, command, get_output_lake
from farelake.operators.reshape import clean_missing
from farelake.plans.landing import queries as landing
from farelake.plans.metrics import queries as metrics
from farelake.plans.reviews import queries as reviews
from farelake.plans.trips import queries as trips
from farelake.plans.tuning import queries as tuning
from farelake.quality import analyzers, checks, suggestions
from farelake.quality import queries as quality
from farelake.quality.report import build_profile_report
from farelake.sources import catalog
from farelake.sources.formats import read_table, write_table
from farelake.sources.lake import Lake
from farelake.sources.workspace import materialize
from farelake.streaming import queries as streaming

Query = Callable[..., DataFrame]

INPUT_TABLE_OPTIONS = ("--input", "--input-format", "--input-option")

QUERY_MODULES = {
    "trips": trips,
    "reviews": reviews,
    "landing": landing,
    "metrics": metrics,
    "tuning": tuning,
    "quality": quality,
    "streaming": streaming,
}

# String parsers for query parameters, keyed by the type of the parameter's default value.
PARAMETER_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def discover_queries() -> dict[str, Query]:
    """Collect the query modules' public DataFrame-returning functions, keyed by ``area.name``."""
    queries = {}
    for area, module in QUERY_MODULES.items():
        for name, query_fn in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                query_fn.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_api
                and inspect.signature(query_fn).return_annotation is DataFrame
            ):
                queries[f"{area}.{name}"] = query_fn
    return queries


def describe_queries() -> str:
    """Return help text listing each query's name, parameters and summary."""
    lines = []
    for name, query_fn in discover_queries().items():
        parameters = (
            f"[{parameter}]" for parameter in _get_parameter_parsers(query_fn)
        )
        lines += [
            " ".join([name, *parameters]),
            f"    {inspect.getdoc(query_fn).splitlines()[0]}",
        ]
    return "\n".join(lines)


def _get_parameter_parsers(query_fn: Query) -> dict[str, Callable[[str], Any]]:
    return {
        name: PARAMETER_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(query_fn).parameters.items()
        if type(parameter.default) in PARAMETER_PARSERS
    }


def _parse_parameters(query_fn: Query, raw_values: Mapping[str, str]) -> dict[str, Any]:
    parsers = _get_parameter_parsers(query_fn)
    if unknown := sorted(raw_values.keys() - parsers.keys()):
        raise SystemExit(
            f"cannot set {unknown}; the query's parameters are {list(parsers)}"
        )
    return {name: parsers[name](text) for name, text in raw_values.items()}


def _show_or_save(df: DataFrame, args: Arguments) -> None:
    if args.save_to:
        write_table(df, args.save_to, args.format, mode="errorifexists")
    else:
        df.show(truncate=40)


@command("name", "--data", "--set", "--save-to", "--format")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a data directory."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(
            f"there is no query {args.name!r}; 'farelake query --help' lists them"
        )
    _show_or_save(
        query_fn(spark, args.data, **_parse_parameters(query_fn, dict(args.set))), args
    )


@command(
    "statement",
    "--input",
    "--input-format",
    "--schema",
    "--tables",
    "--save-to",
    "--format",
)
def sql(spark: SparkSession, args: Arguments) -> None:
    """Register lake directories as external tables and run a SQL statement against them."""
    catalog.register_lake(
        spark, args.schema, Lake(args.input, args.input_format), args.tables
    )
    _show_or_save(spark.sql(args.statement), args)


def _read_input_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.input, args.input_format, **dict(args.input_option))


@command(*INPUT_TABLE_OPTIONS, "--output", "--format")
def profile(spark: SparkSession, args: Arguments) -> None:
    """Write the full exploratory profile of any table."""
    get_output_lake(args).overwrite(
        "profile", build_profile_report(_read_input_table(spark, args))
    )


@command(*INPUT_TABLE_OPTIONS, "--metric", "--save-to", "--format")
def measure(spark: SparkSession, args: Arguments) -> None:
    """Compute the selected metrics for any table."""
    metrics = [analyzers.Metric(name, column or None) for name, column in args.metric]
    _show_or_save(analyzers.measure(_read_input_table(spark, args), metrics), args)


@command(*INPUT_TABLE_OPTIONS, "--where", "--output")
def suggest(spark: SparkSession, args: Arguments) -> None:
    """Infer constraints from trusted rows and write them to the 'constraints' table for --suite."""
    suggestions_df = suggestions.suggest_constraints(
        _read_input_table(spark, args).filter(args.where)
    )
    Lake(args.output, "json").overwrite("constraints", suggestions_df)


@command(
    *INPUT_TABLE_OPTIONS,
    "--complete",
    "--unique",
    "--non-negative",
    "--satisfies",
    "--suite",
)
def check(spark: SparkSession, args: Arguments) -> None:
    """Check constraints on any table, show the results, and exit with status 1 if any fail."""
    constraints = [
        *map(checks.complete, args.complete),
        *map(checks.unique, args.unique),
        *map(checks.non_negative, args.non_negative),
        *(
            checks.satisfies(predicate, column, expr(predicate))
            for column, predicate in args.satisfies
        ),
    ]
    df = _read_input_table(spark, args)
    if args.suite:
        suite_df = read_table(spark, args.suite, "json", suggestions.SUGGESTION_SCHEMA)
        df = clean_missing(df)
        constraints = constraints + suggestions.as_constraints(suite_df)
    results_df = materialize(checks.run_checks(df, constraints), "verdicts")
    results_df.show(len(constraints), truncate=False)
    if results_df.first().check_status != "Success":
        raise SystemExit(f"{args.input} breaks its constraints")
