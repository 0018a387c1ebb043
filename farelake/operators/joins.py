"""Equi-joins that return the same rows regardless of join strategy."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from farelake.functions.columns import named
from farelake.functions.sql_text import quoted
from farelake.operators import skew
from farelake.operators.inspection import (
    broadcast_threshold,
    estimated_bytes,
    can_broadcast,
    measured_bytes,
)

logger = logging.getLogger(__name__)

JOIN_TYPES = ("inner", "left", "right", "outer")
JOIN_STRATEGIES = ("auto", "broadcast", "sort_merge", "shuffle_hash", "salted")
SHUFFLE_HINTS = {
    "sort_merge": "merge",
    "salted": "merge",
    "shuffle_hash": "shuffle_hash",
}

# Uncompressed size limits for explicitly requested broadcasts and for small side tables.
REQUESTED_BROADCAST_BYTES = 1024 * 1024 * 1024
SMALL_BROADCAST_BYTES = 32 * 1024 * 1024


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    *,
    kind: str = "inner",
    strategy: str = "auto",
    spread: int | None = None,
    right_is_unique: bool = False,
    left_keys: DataFrame | None = None,
    broadcast_bytes: int = REQUESTED_BROADCAST_BYTES,
) -> DataFrame:
    """Join on equal, non-null keys. A key named the same on both sides appears once, first.

    Strategies:

    * ``auto`` broadcasts a side that fits the session's threshold, falling back to ``salted``.
      The check uses the in-memory size, which is measured up front.
    * ``broadcast`` does the same with ``broadcast_bytes`` as the limit, and warns on fallback.
    * ``salted`` counts the keys, then splits each hot key into up to ``spread`` salt buckets.
    * ``sort_merge`` and ``shuffle_hash`` are ``salted`` with the corresponding shuffle join.
      ``shuffle_hash`` builds its hash table from the right side.

    A ``spread`` of 1 skips key counting and leaves skew to adaptive query execution (AQE).

    Two hints make key counting cheaper when a side is expensive to compute: ``right_is_unique``
    skips the right side, and ``left_keys`` is a one-column DataFrame to count instead of the left.
    """
    if kind not in JOIN_TYPES:
        raise ValueError(
            f"unknown join kind {kind!r}; choose from {', '.join(JOIN_TYPES)}"
        )
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose from {', '.join(JOIN_STRATEGIES)}"
        )
    right_key = right_key or left_key
    join_keys = [(left_key, right_key)]

    hint = SHUFFLE_HINTS.get(strategy)
    if hint is None:
        max_bytes = broadcast_bytes if strategy == "broadcast" else None
        if kind in ("inner", "left") and can_broadcast(right, max_bytes):
            return _join(left, broadcast(right), join_keys, kind)
        if kind in ("inner", "right") and can_broadcast(left, max_bytes):
            return _join(broadcast(left), right, join_keys, kind)
        if strategy == "broadcast":
            logger.warning(
                "no side of the %s join on %s can be broadcast", kind, left_key
            )
        # Spark estimates from file sizes, so stop it auto-broadcasting a side already found too large.
        build_sides = {"left": [right], "right": [left]}.get(kind, [left, right])
        if min(map(estimated_bytes, build_sides)) <= broadcast_threshold(
            left.sparkSession
        ):
            hint = "merge"

    splits = skew.plan_hot_key_splits(
        left.select(named(left_key)) if left_keys is None else left_keys,
        None if right_is_unique else right.select(named(right_key)),
        spread,
    )
    logger.info("dividing %d hot values of %s", len(splits), left_key)
    if kind == "inner" and not splits:
        return _join(left, right, join_keys, kind, hint)
    left = skew.salt_left(left, left_key, splits)
    right = skew.salt_right(right, right_key, splits)
    return skew.unsalt(
        _join(
            left, right, [*join_keys, (skew.SALT_COLUMN, skew.SALT_COLUMN)], kind, hint
        )
    )


def join_lookups(
    fact_df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str]],
    *,
    kind: str = "left",
    strategy: str = "auto",
    unique: bool = False,
) -> DataFrame:
    """Enrich a fact table from (DataFrame, join key) lookups, each joined on a shared column.

    Set ``unique`` only if no lookup contains duplicate keys.
    """
    if kind not in ("inner", "left"):
        raise ValueError(f"lookups are joined 'inner' or 'left', not {kind!r}")
    join_options = {"kind": kind, "strategy": strategy, "right_is_unique": unique}
    enriched_df = fact_df
    for lookup_df, key in lookups:
        keys_df = fact_df.select(named(key))
        enriched_df = join_tables(
            enriched_df,
            _prefilter_lookup(lookup_df, keys_df),
            key,
            left_keys=keys_df,
            **join_options,
        )
    return enriched_df


def _prefilter_lookup(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large lookup to a small key set (e.g. a micro-batch) to avoid a full shuffle."""
    threshold = broadcast_threshold(lookup_df.sparkSession)
    distinct_keys_df = keys_df.distinct()
    if (
        estimated_bytes(keys_df) <= threshold < estimated_bytes(lookup_df)
        and measured_bytes(distinct_keys_df) <= threshold
    ):
        return lookup_df.join(broadcast(distinct_keys_df), keys_df.columns, "semi")
    return lookup_df


def broadcast_if_small(
    df: DataFrame, max_bytes: int = SMALL_BROADCAST_BYTES
) -> DataFrame:
    """Hint a materialized DataFrame for broadcast if its measured size fits, else for sort-merge."""
    return broadcast(df) if can_broadcast(df, max_bytes) else df.hint("merge")


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[tuple[str, str]],
    kind: str,
    hint: str | None = None,
) -> DataFrame:
    if hint:
        right = right.hint(hint)
    if all(left_key == right_key for left_key, right_key in join_keys):
        return left.join(right, [key for key, _ in join_keys], kind)
    conditions = [
        col(f"l.{quoted(left_key)}") == col(f"r.{quoted(right_key)}")
        for left_key, right_key in join_keys
    ]
    return left.alias("l").join(right.alias("r"), conditions, kind)
