"""Commands for the streaming jobs. Each resumes from the checkpoints in its output directory."""

from pyspark.sql import SparkSession

from farelake.commands.options import Arguments, command, get_output_lake
from farelake.operators.skew import HotKeySplit
from farelake.sources.formats import read_table
from farelake.sources.lake import Lake
from farelake.streaming import avro_topics, fraud, ingest, joins, windows
from farelake.streaming.application import StreamApplication
from farelake.streaming.payloads import CUSTOMER
from farelake.streaming.profiles import ProfileTable
from farelake.streaming.topics import Topic, Topics, open_topic

TOPIC_OPTIONS = ("--rides", "--customers", "--drivers")
STREAM_OPTIONS = ("--source-option", "--every", "--output", "--format")


def _open_topic_from_args(args: Arguments, option: str) -> Topic:
    return open_topic(getattr(args, option), dict(args.source_option))


def _open_topics(args: Arguments) -> Topics:
    return Topics(*(_open_topic_from_args(args, name) for name in Topics._fields))


def _get_skew_options(args: Arguments) -> dict:
    return {
        "splits": [
            HotKeySplit(key, int(num_buckets)) for key, num_buckets in args.split
        ],
        "spread": args.spread,
    }


def _build_application(spark: SparkSession, args: Arguments) -> StreamApplication:
    return StreamApplication(spark, get_output_lake(args), args.every)


@command(*TOPIC_OPTIONS, "--quarantine", *STREAM_OPTIONS)
def ingest_topics(spark: SparkSession, args: Arguments) -> None:
    """Stream the three topics into lake tables."""
    start_ingestion = (
        ingest.ingest_with_quarantine if args.quarantine else ingest.ingest_topics
    )
    with _build_application(spark, args) as application:
        start_ingestion(application, _open_topics(args))


@command("--messages", "--topic", "--registry", *STREAM_OPTIONS)
def ingest_avro(spark: SparkSession, args: Arguments) -> None:
    """Stream an Avro topic into a lake table, decoding each message with its writer schema."""
    messages = _open_topic_from_args(args, "messages").stream(spark)
    registry = read_table(spark, args.registry)
    decoded_df = avro_topics.decode_with_writer_schema(messages, registry, args.topic)
    with _build_application(spark, args) as application:
        application.append(decoded_df, args.topic.replace("-", "_"))


@command(
    "--rides",
    "--sink",
    "--sink-option",
    "--low-latency",
    "--source-option",
    "--every",
    "--output",
)
def deliver_rides(spark: SparkSession, args: Arguments) -> None:
    """Write decoded ride messages to a sink; the output directory only stores checkpoints."""
    rides = _open_topic_from_args(args, "rides")
    trigger = (
        ingest.get_lowest_latency_trigger(rides, args.sink)
        if args.low_latency
        else args.every
    )
    with StreamApplication(spark, Lake(args.output), trigger) as application:
        ingest.write_rides_to_sink(
            application, rides, args.sink, **dict(args.sink_option)
        )


@command(*TOPIC_OPTIONS, *STREAM_OPTIONS)
def window_topics(spark: SparkSession, args: Arguments) -> None:
    """Run the tumbling, sliding and session window aggregations together."""
    with _build_application(spark, args) as application:
        windows.start_all_windows(application, _open_topics(args))


@command(*TOPIC_OPTIONS, *STREAM_OPTIONS)
def watch_fraud(spark: SparkSession, args: Arguments) -> None:
    """Alert on customers and drivers with too many rides in a minute."""
    topics = _open_topics(args)
    with _build_application(spark, args) as application:
        fraud.start_driver_and_customer_alerts(application, topics)
        fraud.watch_distinct_rides(application, topics.rides)


@command("--rides", "--customers", *STREAM_OPTIONS)
def watch_customers(spark: SparkSession, args: Arguments) -> None:
    """Alert on customers with too many rides in a minute (ride and customer topics only)."""
    with _build_application(spark, args) as application:
        fraud.watch_customers(
            application,
            _open_topic_from_args(args, "rides"),
            _open_topic_from_args(args, "customers"),
        )


@command("--rides", "--customers", "--spread", "--split", *STREAM_OPTIONS)
def join_customers(spark: SparkSession, args: Arguments) -> None:
    """Join the ride and customer streams and append every match, regardless of arrival order."""
    rides = _open_topic_from_args(args, "rides")
    customers = _open_topic_from_args(args, "customers")
    with _build_application(spark, args) as application:
        joins.join_customers(application, rides, customers, **_get_skew_options(args))


@command(
    "--rides", "--drivers", "--span-minutes", "--spread", "--split", *STREAM_OPTIONS
)
def join_drivers(spark: SparkSession, args: Arguments) -> None:
    """Join rides to recent driver messages and append every match, keeping state bounded."""
    rides = _open_topic_from_args(args, "rides")
    drivers = _open_topic_from_args(args, "drivers")
    with _build_application(spark, args) as application:
        joins.join_recent_drivers(
            application, rides, drivers, args.span_minutes, **_get_skew_options(args)
        )


@command(*TOPIC_OPTIONS, *STREAM_OPTIONS)
def enrich_rides(spark: SparkSession, args: Arguments) -> None:
    """Enrich each ride with its customer and driver profiles and append the result."""
    with _build_application(spark, args) as application:
        joins.join_current_profiles(application, _open_topics(args))


@command("--customers", *STREAM_OPTIONS)
def track_customers(spark: SparkSession, args: Arguments) -> None:
    """Keep the table of current customer profiles up to date."""
    with _build_application(spark, args) as application:
        ProfileTable(application.lake, CUSTOMER).follow(
            application, _open_topic_from_args(args, "customers")
        )
