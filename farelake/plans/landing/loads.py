"""Load landing files into typed tables. Malformed files yield no records and do not fail a load."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from farelake.functions.columns import named
from farelake.functions.csv_text import (
    split_csv_cells,
    split_csv_records,
    normalize_header,
    unquote_cell,
)
from farelake.operators.json_text import (
    with_json_object,
    with_json_records,
    with_typed_records,
)
from farelake.operators.layout import ensure_parallelism, count_partition_rows
from farelake.operators.reshape import flatten, with_load_time
from farelake.plans.landing.discovery import MAX_COLUMNS, infer_schema
from farelake.runs import run_concurrently
from farelake.sources import storage
from farelake.sources.files import list_files
from farelake.sources.formats import read_table
from farelake.sources.inline import to_struct_type, create_empty_table
from farelake.sources.lake import Lake
from farelake.sources.landing import filter_files_by_path, with_source_columns

logger = logging.getLogger(__name__)

RIDE_FOLDER = "landing/mongodb/rides/json/"
USER_FOLDER = "landing/mongodb/users/json/"
CARD_TOKEN_FOLDER = "landing/mongodb/stripe/json/"
PAYMENT_FOLDER = "landing/postgres/payments/csv/"
VEHICLE_FOLDER = "landing/postgres/vehicle/json/"
SUBSCRIPTION_FOLDER = "landing/postgres/subscription/json/"
SIGN_IN_FOLDER = "landing/redis/auth/json/"

# Relative to the landing folder. Parquet files are binary, so they are read in place.
PARQUET_RIDE_FOLDER = "mongodb/rides/parquet"

RIDE_SCHEMA = """
    id string, user_id bigint, vehicle_id bigint, time_stamp bigint, source string,
    destination string, distance double, price double, surge_multiplier double,
    product_id string, name string, cab_type string, dt_current_timestamp string
"""

PARQUET_RIDE_SCHEMA = f"upload_hour timestamp, {RIDE_SCHEMA}, channel string"

USER_SCHEMA = """
    id bigint, user_id bigint, uid string, first_name string, last_name string, email string,
    date_of_birth string,
    employment struct<title: string, key_skill: string>,
    address struct<
        city: string, street_address: string, zip_code: string, country: string,
        coordinates: struct<lat: double, lng: double>
    >,
    credit_card struct<cc_number: string>,
    subscription struct<plan: string, status: string>,
    dt_current_timestamp string
"""

CARD_TOKEN_SCHEMA = "user_id bigint, dt_current_timestamp string"

PAYMENT_COLUMNS = (
    "user_id",
    "gender",
    "language",
    "job_title",
    "city",
    "country",
    "currency",
    "currency_mode",
    "credit_card_type",
    "subscription_price",
    "time",
)


def parse_json_files(
    files_df: DataFrame, schema: StructType | str, metadata_col: str = "path"
) -> DataFrame:
    """Parse JSON files with ``schema``, keeping the file's ``metadata_col`` on each record.

    Missing fields and strings in numeric fields become null.
    """
    parsed_df = with_typed_records(
        ensure_parallelism(files_df), "body", to_struct_type(schema), "records"
    )
    return parsed_df.select(metadata_col, explode("records").alias("record")).select(
        metadata_col, "record.*"
    )


def parse_json_with_inferred_schema(
    files_df: DataFrame, folder: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Parse a JSON source with an inferred schema and flatten it to one column per leaf field.

    The schema is inferred from all records rather than a sample, so rare fields are included.
    Mixed-type fields become strings, and objects with too many distinct keys remain JSON strings.
    If that applies to the root record, the whole record is returned in one ``record`` column.
    """
    source_files_df = filter_files_by_path(files_df, [folder])
    schema = infer_schema(source_files_df, max_columns)
    if isinstance(schema, StructType):
        return flatten(parse_json_files(source_files_df, schema))
    split_df = with_json_records(ensure_parallelism(source_files_df), "body", "records")
    return split_df.select("path", explode("records").alias("record"))


def parse_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV files into string columns, resolved against each file's normalized header.

    Missing columns, empty values and the literal ``NaN`` become null.
    """
    split_df = ensure_parallelism(files_df).select(
        "path", split_csv_records(col("body")).alias("records")
    )
    with_header_df = split_df.withColumn("header", normalize_header(get("records", 0)))
    column_indices = array(
        *((array_position("header", name) - 1).cast("int") for name in columns)
    )
    rows_df = (
        with_header_df.select("path", "records", column_indices.alias("places"))
        .select("path", "places", posexplode_outer("records").alias("line", "record"))
        .filter(col("line") > 0)
        .select("path", "places", split_csv_cells(col("record")).alias("cells"))
    )

    def parse_cell(index: int) -> Column:
        raw_value = get("cells", col("places")[index])
        return when(~raw_value.isin("", '""', "NaN", '"NaN"'), unquote_cell(raw_value))

    return rows_df.select(
        "path", *(parse_cell(index).alias(name) for index, name in enumerate(columns))
    )


def count_card_tokens_by_user(
    files_df: DataFrame, paths: Sequence[str] = (CARD_TOKEN_FOLDER,)
) -> DataFrame:
    """Count card token records per user in the given files and folders."""
    tokens_df = parse_json_files(
        filter_files_by_path(files_df, paths), CARD_TOKEN_SCHEMA
    )
    return tokens_df.groupBy("user_id").agg(count("user_id").alias("total"))


def flatten_users(files_df: DataFrame) -> DataFrame:
    """Parse the user documents and flatten them to one column per leaf field."""
    return flatten(
        parse_json_files(filter_files_by_path(files_df, [USER_FOLDER]), USER_SCHEMA)
    )


def parse_payments(files_df: DataFrame) -> DataFrame:
    """Parse the payment exports into one DataFrame. A non-integer ``user_id`` becomes null."""
    user_id = col("user_id")
    parsed_user_id = when(user_id.rlike(r"^[+-]?\d+\z"), user_id.try_cast("bigint"))
    payments_df = parse_csv_files(
        filter_files_by_path(files_df, [PAYMENT_FOLDER]), PAYMENT_COLUMNS
    )
    return payments_df.withColumn("user_id", parsed_user_id)


def load_rides(files_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite ``landed_rides``, filling null prices with 0, and log record and file counts."""
    ride_files_df = filter_files_by_path(files_df, [RIDE_FOLDER])
    rides_df = parse_json_files(ride_files_df, RIDE_SCHEMA).fillna({"price": 0.0})
    written_df, file_count = run_concurrently(
        files_df.sparkSession,
        lambda: lake.overwrite("landed_rides", rides_df),
        ride_files_df.count,
    )
    logger.info("read %d ride records from %d files", written_df.count(), file_count)
    return written_df


def load_parquet(
    spark: SparkSession,
    pattern: str,
    lake: Lake,
    name: str = "landed_parquet_rides",
    expected: StructType | str = PARQUET_RIDE_SCHEMA,
) -> DataFrame:
    """Overwrite a table with all Parquet files matching a glob, and log read statistics.

    The schema is merged from the footers of all files. Columns missing from a file are null in
    its rows. The ``expected`` columns come first and are included even if no file has them.
    """
    df = create_empty_table(spark, expected)
    file_count = 0
    if storage.has_glob_matches(spark, pattern):
        file_count = list_files(spark, pattern).count()
    if file_count:
        source_df = read_table(spark, pattern, mergeSchema="true")
        missing_cols_df = df.drop(*source_df.columns)
        extra_cols = source_df.drop(*df.columns).columns
        merged_df = source_df.unionByName(missing_cols_df, allowMissingColumns=True)
        df = merged_df.select(*map(named, df.columns + extra_cols))
    written_df = lake.overwrite(name, df)
    partition_count, record_count = (
        count_partition_rows(df).selectExpr("count(*)", "sum(row_count)").first()
    )
    logger.info(
        "read %d records from %d files in %d partitions",
        record_count or 0,
        file_count,
        partition_count,
    )
    return written_df


def write_records_by_source(
    files_df: DataFrame, lake: Lake, loaded_at: datetime
) -> DataFrame:
    """Overwrite ``landed_records`` with all JSON records, partitioned by store and object name.

    Each row holds the raw JSON, its source file, its position in that file and the load timestamp.
    """
    json_files_df = with_source_columns(files_df).filter(col("file_format") == "json")
    split_df = with_json_records(ensure_parallelism(json_files_df), "body", "documents")
    documents_df = split_df.select(
        "*", posexplode("documents").alias("place", "document")
    )
    parsed_df = with_json_object(
        documents_df, "document", to_struct_type("user_id bigint"), "record"
    )
    records_df = with_load_time(parsed_df, loaded_at).select(
        "store",
        "object_name",
        "path",
        (col("place") + 1).alias("position"),
        "record.user_id",
        "loaded_at",
        "document",
    )
    # There are few sources, so avoid a shuffle and let each task write to every output partition.
    return lake.overwrite("landed_records", records_df, ["store", "object_name"])
