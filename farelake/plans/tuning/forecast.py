"""Compute the exact cardinality of a join without running it."""

from pyspark.sql import DataFrame

from farelake.functions.columns import as_columns
from farelake.operators.skew import count_keys

# Aggregates over the per-key left, right and output row counts.
FORECAST_AGGREGATES = {
    "left_rows": "sum(lefts)",
    "right_rows": "sum(rights)",
    "pair_count": "sum(pairs)",
    "unmatched_left_rows": "sum(if(pairs = 0, lefts, 0))",
    "unmatched_right_rows": "sum(if(pairs = 0, rights, 0))",
    "multiplied_left_rows": "sum(if(pairs > lefts, lefts, 0))",
    "largest_key_pairs": "max(pairs)",
}


def forecast_join(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return a one-row summary of an inner join's output size, unmatched rows and fan-out.

    Each input holds a single join key column. Orphan rows, duplicate lookup keys and skewed keys
    are detected from key counts alone, without materializing the join.
    """
    key_counts = count_keys(left_keys, right_keys)
    pair_counts = key_counts.selectExpr(
        "*", "if(isnull(key), 0, lefts * rights) AS pairs"
    )
    return pair_counts.agg(*as_columns(FORECAST_AGGREGATES)).fillna(0)
