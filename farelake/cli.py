"""Command-line interface: parses arguments and runs one command in its own Spark session."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.commands import analysis, batch, streams
from farelake.commands.options import OPTIONS, Arguments, Command
from farelake.plans.reviews.ratings import RatingsConfig
from farelake.session import create_session
from farelake.sources.workspace import run_folder

COMMANDS = {
    member.name: member
    for module in (batch, streams, analysis)
    for member in vars(module).values()
    if isinstance(member, Command)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="farelake")
    for option in ("--master", "--conf"):
        parser.add_argument(option, **OPTIONS[option])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job, options in COMMANDS.values():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.choices["query"].epilog = analysis.describe_queries()
    return parser


def _get_requested_formats(args: Arguments) -> set[str]:
    if "config" in args:
        config = RatingsConfig.from_file(args.config)
        return {config.input_format, config.table_format}
    return {
        getattr(args, option) for option in ("input_format", "format") if option in args
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    with create_session(
        f"farelake {args.command}",
        master=args.master,
        with_delta="delta" in _get_requested_formats(args),
        settings=dict(args.conf),
    ) as spark:
        run_command(spark, args)


def run_command(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command and clean up its intermediate tables."""
    with run_folder(spark):
        args.job(spark, args)
