"""Spark session creation and temporary configuration overrides."""

import os
import re
import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Spark sends Arrow batches of up to 64 MB to Python. With long strings, copies of these batches
# can use hundreds of megabytes of off-heap memory on an executor.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **SMALL_ARROW_BATCH_SETTINGS,
}

# Initial shuffle partitions per core on a cluster; AQE coalesces the small ones.
SHUFFLE_PARTITIONS_PER_CORE = 16

# Leave headroom for a small cluster to scale out.
MIN_CLUSTER_PARTITIONS = 200

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

# Per session and config key: the original value, then each active ``session_settings`` override.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store. Hadoop resolves any unset values."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls) -> "ObjectStore":
        """Read the endpoint and credentials from the standard AWS environment variables."""
        return cls(
            endpoint=os.environ.get("AWS_ENDPOINT_URL"),
            access_key=os.environ.get("AWS_ACCESS_KEY_ID"),
            secret_key=os.environ.get("AWS_SECRET_ACCESS_KEY"),
            session_token=os.environ.get("AWS_SESSION_TOKEN"),
        )

    def settings(self) -> dict[str, str]:
        """Return the Spark settings for ``s3a://`` paths. Custom endpoints use path-style access."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": "true" if self.endpoint else None,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "session.token": self.session_token,
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }


def create_session(
    app_name: str,
    *,
    master: str | None = None,
    store: ObjectStore | None = None,
    with_delta: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    config = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site costs about a dozen JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(store or ObjectStore.from_environment()).settings(),
        **(DELTA_SETTINGS if with_delta else {}),
        **({"spark.master": master} if master else {}),
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS | get_shuffle_defaults(spark))
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply default SQL settings without overriding explicitly configured values."""
    for key, value in get_missing_settings(spark, defaults).items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_core_count(spark: SparkSession) -> int:
    """Return the session's core count, or its maximum under dynamic allocation."""
    max_executors = int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0"))
    max_cores = max_executors * int(spark.conf.get("spark.executor.cores", "1"))
    # An unrealistically high limit means allocation is unbounded, so ignore it.
    return max(
        spark.sparkContext.defaultParallelism, max_cores if max_cores <= 100_000 else 0
    )


def get_shuffle_defaults(spark: SparkSession) -> dict[str, str]:
    """Return a cluster's initial shuffle partition setting, unless a partition count is set."""
    if is_local(spark) or spark.conf.get("spark.sql.shuffle.partitions", None):
        return {}
    num_partitions = max(
        SHUFFLE_PARTITIONS_PER_CORE * get_core_count(spark), MIN_CLUSTER_PARTITIONS
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stream's state store, which cannot be changed later."""
    return max(get_core_count(spark), 1 if is_local(spark) else MIN_CLUSTER_PARTITIONS)


def get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values_by_token = _OVERRIDES.setdefault((spark, key), {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values_by_token[token]
            *older_values, latest_value = values_by_token.values()
            if not older_values:
                del _OVERRIDES[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session can use for a shuffle."""
    return max(
        get_core_count(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
