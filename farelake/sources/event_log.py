"""Read Spark event logs into a DataFrame of ``path``, ``line_no`` and ``line``.

Each path identifies the log of one application run. Line numbers start at 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from farelake.operators.json_text import with_json_object
from farelake.operators.layout import ensure_parallelism
from farelake.operators.ordering import with_line_numbers
from farelake.sources.inline import to_struct_type

# Rolling log files are named "events_<n>_<application id>", followed by the codec suffix.
ROLLING_PART_PATTERN = r"/events_(\d+)_(?=[^/]*$)"
CODEC_SUFFIX_PATTERN = r"\.zstd(?=(\.inprogress)?$)"

EVENT_NAME_PATTERN = (
    r"^(?:org\.apache\.spark\.sql\.execution\.ui\.)?SparkListener(\w+)\z"
)


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all uncompressed or Zstandard logs under a folder, merging each rolling log's files."""
    raw_df = spark.read.option("recursiveFileLookup", "true").text(folder)
    file_path = col("_metadata.file_path")
    lines_df = raw_df.select(
        regexp_replace(
            regexp_replace(file_path, ROLLING_PART_PATTERN, "/"),
            CODEC_SUFFIX_PATTERN,
            "",
        ).alias("path"),
        regexp_extract(file_path, ROLLING_PART_PATTERN, 1)
        .try_cast("bigint")
        .alias("part"),
        col("value").alias("line"),
    )
    return with_line_numbers(lines_df, "path", "part").select("path", "line_no", "line")


def parse_events(
    lines_df: DataFrame, event_types: Sequence[str], fields_ddl: str
) -> DataFrame:
    """Parse the given event types into ``path``, ``line_no``, ``line``, ``kind`` and event fields.

    ``fields_ddl`` declares the fields to extract. An event type (``kind``) is the part of the event
    name after ``SparkListener``. Lines are prefiltered so that only possible matches are parsed,
    and those that are not complete JSON objects are skipped.
    """
    candidates_df = ensure_parallelism(
        lines_df.filter(col("line").rlike("|".join([*event_types, r"\\u00[4-7]"])))
    )
    parsed_df = with_json_object(
        candidates_df, "line", to_struct_type(f"Event string, {fields_ddl}"), "event"
    )
    event_type = regexp_extract("event.Event", EVENT_NAME_PATTERN, 1).alias("kind")
    events_df = parsed_df.select("path", "line_no", "line", event_type, "event.*")
    return events_df.filter(col("kind").isin(event_types))
