"""Run multiple streaming queries as one application that resumes from checkpoints."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.operators.layout import kept
from farelake.session import (
    session_settings,
    get_state_partition_count,
    get_missing_settings,
)
from farelake.sources import storage
from farelake.sources.formats import WRITE_OPTIONS, require_format
from farelake.sources.lake import Lake

logger = logging.getLogger(__name__)

# Applied unless set on the Spark session: keep state on disk instead of the heap, and
# merge session windows within each partition before the shuffle.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Spark's default checkpoint file manager spawns several processes per file on a mounted disk.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

POLL_SECONDS = 0.1

# Appends rows to the named lake table.
Append = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for streaming queries, and whether they stop once caught up."""

    trigger: Mapping[str, str | bool]
    until_caught_up: bool = False

    @classmethod
    def every(cls, interval: str, until_caught_up: bool = False) -> "Pace":
        """Create a processing-time trigger with the given ``interval``, such as ``10 seconds``."""
        return cls({"processingTime": interval}, until_caught_up)


# Process all available data, then stop.
AVAILABLE_NOW = Pace({"availableNow": True})


class StreamApplication:
    """Starts and monitors streaming queries that write to a lake.

    Exiting the ``with`` block waits for all queries to terminate. If one fails, the others are
    stopped and its error is raised. Checkpoints are stored in the lake under each query's name.
    """

    def __init__(self, spark: SparkSession, lake: Lake, pace: Pace = AVAILABLE_NOW):
        require_format(spark, lake.table_format)
        self.spark = spark
        self.lake = lake
        self.pace = pace
        self.queries: dict[str, StreamingQuery] = {}
        self._schemas: dict[str, StructType | str] = {}

    def deliver(self, rows: DataFrame, name: str, sink: str, **options: str) -> None:
        """Start a query that writes to any Spark sink, such as ``console`` or ``kafka``."""
        self._start(rows.writeStream.format(sink).options(**options), name)

    def append(self, rows: DataFrame, table_name: str) -> None:
        """Start a query that appends to a lake table with exactly-once semantics."""
        table_format = self.lake.table_format
        self._schemas[table_name] = rows.schema
        options = WRITE_OPTIONS.get(table_format, {})
        self.deliver(
            rows, table_name, table_format, path=self.lake.path(table_name), **options
        )

    def for_each_batch(
        self,
        rows: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Start a query that passes micro-batches to ``batch_handler``, which must be idempotent."""
        self._start(rows.writeStream.foreachBatch(batch_handler), name)

    def append_derived(
        self,
        rows: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, Append], None],
    ) -> None:
        """Start a query that calls ``batch_handler`` with micro-batches and a lake append function.

        Each batch has its own ``batch_id`` partition, so replaying it creates no duplicates.
        A table supports only one append per batch, from a single query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def append(derived_df: DataFrame, table_name: str) -> None:
                output_df = derived_df.withColumn("batch_id", lit(batch_id))
                self.lake.add_partitions(table_name, output_df, ["batch_id"])

            with kept(batch_df):
                # count() runs every task, which a stateful query needs to commit its state.
                if batch_df.count():
                    batch_handler(batch_df, append)

        self.for_each_batch(rows, name, process_batch)

    def run_ahead(self, start_queries: Callable[["StreamApplication"], None]) -> None:
        """Run ``start_queries`` over the backlog, then continue with this application's trigger.

        This brings their tables up to date before any later queries start.
        """
        with StreamApplication(self.spark, self.lake, AVAILABLE_NOW) as catch_up_app:
            start_queries(catch_up_app)
        if self.pace != AVAILABLE_NOW:
            start_queries(self)

    def read(
        self, table_name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a lake table's current contents. Tables written by ``append`` need no schema."""
        return self.lake.read(
            self.spark, table_name, schema or self._schemas.get(table_name)
        )

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        if name in self.queries:
            raise ValueError(f"the application already has a stream named {name!r}")
        checkpoint_path = self.lake.progress_path(name)
        num_partitions = str(get_state_partition_count(self.spark))
        defaults = STATE_DEFAULTS | {"spark.sql.shuffle.partitions": num_partitions}
        if storage.qualify_path(self.spark, checkpoint_path).startswith("file:"):
            defaults |= MOUNTED_DISK_DEFAULTS
        with session_settings(self.spark, get_missing_settings(self.spark, defaults)):
            checkpointed_writer = writer.option("checkpointLocation", checkpoint_path)
            self.queries[name] = checkpointed_writer.trigger(
                **self.pace.trigger
            ).start()

    def _wait(self) -> None:
        if self.pace.until_caught_up:
            for query in self.queries.values():
                query.processAllAvailable()
            return
        running = list(self.queries.values())
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]

    def _log_progress(self) -> None:
        for name, query in self.queries.items():
            batches = query.recentProgress
            input_count = sum(batch.numInputRows for batch in batches)
            logger.info(
                "%s read %d rows in its last %d batches",
                name,
                input_count,
                len(batches),
            )
            state_operators = [op for batch in batches for op in batch.stateOperators]
            if late_count := sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                logger.warning(
                    "%s dropped at least %d rows that came too late", name, late_count
                )

    def __enter__(self) -> "StreamApplication":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self._wait()
                self._log_progress()
        finally:
            for query in self.queries.values():
                query.stop()
