"""Benchmark the runtime, shuffle and spill of one join workload under different settings."""

from collections.abc import Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from farelake.operators import skew
from farelake.operators.inspection import (
    PlanCost,
    can_broadcast,
    join_strategies,
    plan_cost,
)
from farelake.operators.joins import REQUESTED_BROADCAST_BYTES, join_tables
from farelake.operators.layout import target_partition_bytes, kept
from farelake.runs import labelled_run, timed
from farelake.session import session_settings, get_shuffle_parallelism
from farelake.sources.inline import create_inline_table


class Variant(NamedTuple):
    """A benchmark configuration. ``width`` multiplies the session's shuffle partition count.

    Skew is handled by adaptive query execution (AQE) if enabled, and otherwise by salting.
    """

    name: str
    strategy: str
    adaptive: bool = True
    width: int = 1
    keep_in: str | None = None


STANDARD_VARIANTS = (
    Variant("broadcast", "broadcast"),
    Variant("sort_merge", "sort_merge"),
    Variant("shuffle_hash", "shuffle_hash"),
    Variant("salted_fixed_partitions", "salted", adaptive=False),
    Variant("salted_more_partitions", "salted", adaptive=False, width=3),
    Variant("kept_in_memory", "sort_merge", keep_in="memory"),
    Variant("kept_on_disk", "sort_merge", keep_in="disk"),
)

BENCHMARK_SCHEMA = """
    variant string, strategy string, adaptive boolean, shuffle_partitions int, kept_in string,
    join_used string, city_count bigint, pair_count bigint, stars_sum bigint, first_seconds double,
    repeat_seconds double, shuffle_bytes bigint, shuffle_rows bigint, spilled_bytes bigint
"""
COST_METRICS = ("shuffle_bytes", "shuffle_rows", "spilled_bytes")


def benchmark_variants(
    reviews: DataFrame,
    businesses: DataFrame,
    variants: Sequence[Variant] = STANDARD_VARIANTS,
    broadcast_bytes: int = REQUESTED_BROADCAST_BYTES,
) -> DataFrame:
    """Join reviews to businesses under each variant and aggregate the result by city twice.

    The second pass shows the benefit of caching the join. Runtime, shuffle and spill for the first
    pass include hot key detection. The first variant runs one extra time as a warm-up. All variants
    produce the same totals. If ``businesses`` exceeds ``broadcast_bytes``, the broadcast variant is
    skipped: its ``join_used`` is ``not_applicable`` and its metrics are null.
    """
    facts = reviews.select("business_id", "stars")
    lookup = businesses.select("business_id", "city")
    runs = [*variants[:1], *variants]
    results = [
        _benchmark_variant(facts, lookup, variant, broadcast_bytes) for variant in runs
    ]
    return create_inline_table(reviews.sparkSession, results[1:], BENCHMARK_SCHEMA)


def _build_variant_settings(
    variant: Variant, num_partitions: int, partition_bytes: int
) -> dict[str, str]:
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": str(variant.adaptive).lower(),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        # Detect skewed partitions relative to the input size rather than by a fixed threshold.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            partition_bytes
        ),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }


def _compute_totals(joined: DataFrame) -> DataFrame:
    by_city = joined.groupBy("city").agg(
        count("*").alias("pairs"), F.sum("stars").alias("stars")
    )
    return by_city.selectExpr("count(*)", "zeroifnull(sum(pairs))", "sum(stars)")


def _measure_key_count_cost(facts: DataFrame, lookup: DataFrame) -> PlanCost:
    key_counts = skew.count_keys(
        facts.select("business_id"), lookup.select("business_id")
    )
    total = key_counts.agg(expr("sum(lefts + rights)"))
    total.collect()
    return plan_cost(total)


def _benchmark_variant(
    facts: DataFrame, lookup: DataFrame, variant: Variant, broadcast_bytes: int
) -> tuple:
    spark = facts.sparkSession
    num_partitions = get_shuffle_parallelism(spark) * variant.width
    variant_fields = (
        variant.name,
        variant.strategy,
        variant.adaptive,
        num_partitions,
        variant.keep_in,
    )
    if variant.strategy == "broadcast" and not can_broadcast(lookup, broadcast_bytes):
        return *variant_fields, "not_applicable", *[None] * 8
    settings = _build_variant_settings(
        variant, num_partitions, target_partition_bytes(facts)
    )
    salt_buckets = 1 if variant.adaptive else None
    join_options = {
        "strategy": variant.strategy,
        "spread": salt_buckets,
        "broadcast_bytes": broadcast_bytes,
    }
    with labelled_run(spark, f"variant {variant.name}"), session_settings(
        spark, settings
    ):
        joined, planning_seconds = timed(
            lambda: join_tables(facts, lookup, "business_id", **join_options)
        )
        with kept(joined, variant.keep_in) if variant.keep_in else nullcontext():
            first_pass = _compute_totals(joined)
            [totals], first_seconds = timed(first_pass.collect)
            join_used = next(iter(join_strategies(first_pass)), None)
            costs = [plan_cost(first_pass)]
            _, repeat_seconds = timed(_compute_totals(joined).collect)
        if salt_buckets is None and variant.strategy != "broadcast":
            costs.append(_measure_key_count_cost(facts, lookup))
    cost_totals = [
        sum(getattr(cost, metric) for cost in costs) for metric in COST_METRICS
    ]
    return (
        *variant_fields,
        join_used,
        *totals,
        planning_seconds + first_seconds,
        repeat_seconds,
        *cost_totals,
    )
