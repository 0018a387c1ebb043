"""Entry points that run landing jobs on a data directory. Writes go to a new temporary path."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.landing import compaction, discovery, loads
from farelake.sources.lake import Lake
from farelake.sources.tables import load_table
from farelake.sources.workspace import new_temp_path

DEFAULT_LOAD_TIME = datetime(2024, 7, 5, tzinfo=UTC)


def _load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "landing_files")


def user_totals(
    spark: SparkSession,
    data_dir: str,
    paths: Sequence[str] = (loads.CARD_TOKEN_FOLDER,),
) -> DataFrame:
    """Count card token records per user."""
    return loads.count_card_tokens_by_user(_load_landing_files(spark, data_dir), paths)


def landed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed table of landed rides."""
    return loads.load_rides(
        _load_landing_files(spark, data_dir), Lake(new_temp_path(spark, "landed-rides"))
    )


def flat_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed user documents, flattened to one column per leaf field."""
    return loads.flatten_users(_load_landing_files(spark, data_dir))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed payment exports with normalized column names."""
    return loads.parse_payments(_load_landing_files(spark, data_dir))


def sign_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nested sign-in documents with an inferred schema and flatten them."""
    return loads.parse_json_with_inferred_schema(
        _load_landing_files(spark, data_dir), loads.SIGN_IN_FOLDER
    )


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed vehicle records with an inferred schema."""
    return loads.parse_json_with_inferred_schema(
        _load_landing_files(spark, data_dir), loads.VEHICLE_FOLDER
    )


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed subscription records with an inferred schema."""
    return loads.parse_json_with_inferred_schema(
        _load_landing_files(spark, data_dir), loads.SUBSCRIPTION_FOLDER
    )


def load_records_by_source(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Write and return all landed JSON records with their source metadata and load timestamp."""
    lake = Lake(new_temp_path(spark, "landed-records"))
    return loads.write_records_by_source(
        _load_landing_files(spark, data_dir), lake, loaded_at
    )


def file_inventory(
    spark: SparkSession, data_dir: str, pattern: str = "**"
) -> DataFrame:
    """Return the size and record count of each landing file matching a glob pattern."""
    return discovery.file_inventory(_load_landing_files(spark, data_dir), pattern)


def discovered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each landed JSON source, with inferred types and non-null counts."""
    return discovery.discover_fields(_load_landing_files(spark, data_dir))


def compact_landing_folders(
    spark: SparkSession, data_dir: str, cores: int = 6
) -> DataFrame:
    """Compact the landing files for the given core count and return per-folder statistics."""
    return compaction.compact(
        _load_landing_files(spark, data_dir), new_temp_path(spark, "bundles"), cores
    )
