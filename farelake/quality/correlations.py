"""Pairwise Pearson correlations between numeric columns.

Each pair uses only the rows where both columns have a value. With native Spark aggregates, this
takes over a thousand aggregation buffers for 17 columns. Instead, each task uses NumPy to reduce
its partition to one row of moments per pair, and Spark merges the partial results.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelake.functions.columns import as_columns, numeric_fields
from farelake.functions.sql_text import quoted
from farelake.session import pickle_module_by_value
from farelake.sources.inline import create_empty_table, create_inline_table

pickle_module_by_value(__name__)

PAIR_KEYS = ["column_a", "column_b"]
PAIR_SCHEMA = "column_a string, column_b string"

# For a column pair (x, y): the means, the sums of products of deviations from the means, and the
# min/max values. Uncentered sums would lose all precision for values far from zero.
MOMENTS = ("x", "y", "xx", "xy", "yy", "low_x", "low_y", "high_x", "high_y")


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` per numeric column pair, treating NaN as missing.

    The correlation is null if either column is constant over the rows where both have a value.
    """
    spark = df.sparkSession
    names = sorted(field.name for field in numeric_fields(df.schema))
    if len(names) < 2:
        return create_empty_table(
            spark, f"{PAIR_SCHEMA}, pair_count bigint, correlation double"
        )

    numeric_df = df.select(
        *as_columns({name: f"double({quoted(name)})" for name in names})
    )
    moments_schema = ", ".join(
        [PAIR_SCHEMA, "n bigint", *(f"{moment} double" for moment in MOMENTS)]
    )
    pair_window = "OVER (PARTITION BY column_a, column_b)"
    mean_offsets = {
        f"d{v}": f"{v} - sum(n * {v}) {pair_window} / sum(n) {pair_window}"
        for v in "xy"
    }
    moments_df = numeric_df.mapInArrow(
        _compute_partition_moments, moments_schema
    ).select("*", *as_columns(mean_offsets))

    xx, xy, yy = (f"sum({a}{b} + n * d{a} * d{b})" for a, b in ("xx", "xy", "yy"))
    # Detect constant columns by min/max, since rounding can give them a tiny nonzero variance.
    both_vary = "min(low_x) < max(high_x) AND min(low_y) < max(high_y)"
    agg_exprs = {
        "pair_count": "sum(n)",
        "correlation": f"if({both_vary}, try_divide({xy}, sqrt({xx}) * sqrt({yy})), NULL)",
    }
    correlations_df = moments_df.groupBy(*PAIR_KEYS).agg(*as_columns(agg_exprs))
    pairs_df = create_inline_table(spark, combinations(names, 2), PAIR_SCHEMA)
    return pairs_df.join(broadcast(correlations_df), PAIR_KEYS, "left").fillna(
        {"pair_count": 0}
    )


class _RunningMoments:
    """Incrementally computed ``MOMENTS`` for one column pair."""

    def __init__(self) -> None:
        self.count = 0
        self.means = np.zeros(2)
        self.products = np.zeros((2, 2))
        self.lows = np.full(2, np.inf)
        self.highs = np.full(2, -np.inf)

    def add(self, points: np.ndarray) -> None:
        """Update the moments with a batch of x and y values of shape ``(2, n)``."""
        batch_size = points.shape[1]
        batch_means = points.mean(axis=1)
        deviations = points - batch_means[:, None]
        delta = batch_means - self.means
        weight = batch_size / (self.count + batch_size)
        self.products += deviations @ deviations.T + np.outer(
            delta * self.count * weight, delta
        )
        self.means += delta * weight
        self.count += batch_size
        self.lows = np.minimum(self.lows, points.min(axis=1))
        self.highs = np.maximum(self.highs, points.max(axis=1))

    def as_row(self) -> dict[str, float]:
        """Return the moments keyed by name, with the row count as ``n``."""
        values = (
            *self.means,
            *self.products[np.triu_indices(2)],
            *self.lows,
            *self.highs,
        )
        return {"n": self.count, **dict(zip(MOMENTS, values, strict=True))}


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments_by_pair = {}
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        valid_masks = {name: ~np.isnan(column) for name, column in values.items()}
        for a, b in combinations(values, 2):
            pair_mask = valid_masks[a] & valid_masks[b]
            if pair_mask.any():
                points = np.stack([values[a][pair_mask], values[b][pair_mask]])
                moments_by_pair.setdefault((a, b), _RunningMoments()).add(points)
    if moments_by_pair:
        rows = [
            {"column_a": a, "column_b": b, **moments.as_row()}
            for (a, b), moments in moments_by_pair.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)
