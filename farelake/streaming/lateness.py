"""Message lateness metrics per topic, used to choose a watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from farelake.functions.sql_text import NamedExpressions
from farelake.operators.aggregates import aggregate_rows

DELAY_THRESHOLDS_SECONDS = (0, 10, 60, 300, 3600)

OFFSETS_PER_BLOCK = 20_000

_PARTITION = ("topic", "partition_no")
_BLOCK = (*_PARTITION, "block")


def compute_message_delays(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Compute each message's ``delay_ms`` behind its partition's running max timestamp (0 if in order).

    A broker partition is far too large for one task, so it is split into offset blocks. Only the
    max timestamp of each block goes through the partition-wide window.
    """
    messages_with_block = messages.selectExpr(
        *_PARTITION,
        "offset_no",
        f"offset_no DIV {offsets_per_block:d} AS block",
        "unix_millis(timestamp) AS sent",
    )
    preceding_blocks_window = (
        Window.partitionBy(*_PARTITION)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        messages_with_block.groupBy(*_BLOCK)
        .agg(F.max("sent").alias("newest"))
        .select(
            *_BLOCK,
            F.max("newest").over(preceding_blocks_window).alias("newest_before"),
        )
    )
    block_running_max = F.max("sent").over(
        Window.partitionBy(*_BLOCK).orderBy("offset_no")
    )
    delay = greatest("newest_before", block_running_max) - col("sent")
    return messages_with_block.join(blocks, [*_BLOCK]).select(
        *_PARTITION, "offset_no", delay.alias("delay_ms")
    )


def build_lateness_report(
    messages: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS_SECONDS
) -> DataFrame:
    """Report, per topic, how many messages exceed each delay threshold (in seconds)."""

    def build_metrics(seconds: int) -> NamedExpressions:
        late_count_expr = f"count_if(delay_ms > {seconds * 1000:d})"
        return {
            "wait_seconds": str(seconds),
            "message_count": "count(*)",
            "late_count": late_count_expr,
            "late_share": f"{late_count_expr} / count(*)",
            "longest_delay_ms": "max(delay_ms)",
        }

    return aggregate_rows(
        compute_message_delays(messages), map(build_metrics, thresholds), ["topic"]
    )
