"""Build a full data profiling report as a long-format DataFrame of findings.

Each row has a ``section``, the ``column_name`` it describes, an ``item``, a numeric ``value`` and
a string ``detail``:

===========  =============================  ===================  ==============================
section      item                           value                detail
===========  =============================  ===================  ==============================
overview     table-level metric name        metric value
meaning      inferred semantic type                              data type
statistic    column metric name             metric value
text         string column metric name      metric value
top_value    frequency rank                 row count            the value
histogram    bin index                      row count            bin edges
correlation  the other column               Pearson coefficient
interaction  the other column               row count            quartiles of the two values
alert        alert name                     ratio or metric      the other column, if any
===========  =============================  ===================  ==============================
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, isnotnull, isnull
from pyspark.sql.types import NumericType, StructField

from farelake.functions.columns import as_columns, row_hash
from farelake.functions.sql_text import (
    NamedExpressions,
    finite_or_null,
    string_literal,
    quoted,
    array_of_structs,
)
from farelake.operators.aggregates import count_rows, aggregate_per_column
from farelake.operators.layout import ensure_parallelism
from farelake.operators.ordering import top_n_per_group
from farelake.operators.reshape import union_all
from farelake.quality.correlations import compute_correlations
from farelake.quality.distributions import (
    PERCENTILES,
    bin_edge_exprs,
    bin_exprs,
    bucket_index_sql,
    approx_quantiles_sql,
)
from farelake.quality.frequencies import compute_value_frequencies
from farelake.runs import run_concurrently
from farelake.sources.workspace import materialize

# Helper column holding a 128-bit fingerprint of each row, counted like any other column.
ROW_FINGERPRINT_COLUMN = "_whole_row_fingerprint"

HIGH_RATIO_THRESHOLD = 0.9
LOW_RATIO_THRESHOLD = 0.1
MAX_CATEGORIES = 20
FREE_TEXT_WORD_THRESHOLD = 5
ZERO_RATIO_THRESHOLD = 0.5
SKEWNESS_THRESHOLD = 5
CORRELATION_THRESHOLD = 0.9

# Patterns for inferring a string's semantic type. Each must match the entire string.
TEXT_PATTERNS = {
    "date_time": r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z",
    "number": r"^[+-]?\d+(\.\d+)?\z",
    "email": r"^[^@\s]++@[^@\s.]++\.[^@\s]++\z",
    "url": r"^https?://\S+\z",
}


def _weighted_mean_sql(expr: str) -> str:
    """Build SQL for the mean of ``expr``, weighting each distinct value by its ``row_count``."""
    weighted_sum = f"sum(double({expr}) * row_count)"
    return f"try_divide({weighted_sum}, sum(nvl2({expr}, row_count, 0)))"


# Per-column aggregates over ``compute_value_frequencies``, so each distinct string is checked once.
VALUE_STATISTICS = {
    "value_count": "sum(nvl2(value, row_count, 0))",
    "distinct_count": "count(value)",
    "missing_share": _weighted_mean_sql("isnull(value)"),
    "infinite_share": _weighted_mean_sql("abs(number) = double('infinity')"),
    "zero_share": _weighted_mean_sql("number = 0"),
    "negative_share": _weighted_mean_sql("number < 0"),
    "whole_share": _weighted_mean_sql("number = rint(number)"),
}
TEXT_STATISTICS = {
    "min_length": "min(length(text))",
    "mean_length": _weighted_mean_sql("length(text)"),
    "max_length": "max(length(text))",
    "mean_words": _weighted_mean_sql(r"regexp_count(text, r'\S+')"),
    "blank_share": _weighted_mean_sql("trim(text) = ''"),
    "padded_share": _weighted_mean_sql("trim(text) != text"),
    "capitalized_share": _weighted_mean_sql(
        r"text RLIKE r'^\p{Lu}[\p{L}\p{M} .-]*+\z'"
    ),
    "non_ascii_share": _weighted_mean_sql("length(text) < octet_length(text)"),
    **{
        f"{pattern_name}_share": _weighted_mean_sql(
            f"text RLIKE {string_literal(pattern)}"
        )
        for pattern_name, pattern in TEXT_PATTERNS.items()
    },
}

# Aggregate templates, where ``x`` is the expression for a column's finite values.
NUMERIC_STATISTICS = {
    "mean": "avg({x})",
    "stddev": "stddev_samp({x})",
    "skewness": "if(min({x}) < max({x}), skewness({x}), NULL)",
    "minimum": "min({x})",
    **{
        f"percent_{percentile}": approx_quantiles_sql("{x}", PERCENTILES) + f"[{index}]"
        for index, percentile in enumerate(PERCENTILES)
    },
    "maximum": "max({x})",
}

# Heuristics that infer a column's semantic type from its data type and statistics. The first
# matching rule applies.
SEMANTIC_TYPE_RULES = {
    "empty": "value_count = 0",
    "date_time": "data_type IN ('date', 'timestamp', 'timestamp_ntz')",
    **{
        f"{pattern_name}_text": f"is_text AND {pattern_name}_share >= {HIGH_RATIO_THRESHOLD}"
        for pattern_name in TEXT_PATTERNS
    },
    "constant": "distinct_count = 1",
    "flag": "distinct_count = 2",
    "free_text": f"is_text AND mean_words >= {FREE_TEXT_WORD_THRESHOLD}",
    "name": f"is_text AND capitalized_share >= {HIGH_RATIO_THRESHOLD} AND distinct_count > {MAX_CATEGORIES}",
    "identifier": "mostly_distinct AND (whole_share = 1 OR is_text AND mean_words <= 1)",
    "count": f"whole_share = 1 AND negative_share < {LOW_RATIO_THRESHOLD}",
    "measure": "isnotnull(infinite_share)",
    "category": f"distinct_count <= {MAX_CATEGORIES}",
    "label": "is_text",
}

# Maps each column alert to its (reported metric, trigger condition).
ALERT_RULES = {
    "constant": ("distinct_count", "distinct_count = 1"),
    "nearly_unique": (
        "distinct_count",
        "mostly_distinct AND distinct_count < value_count",
    ),
    "mostly_zero": ("zero_share", f"zero_share > {ZERO_RATIO_THRESHOLD}"),
    "skewed": ("skewness", f"abs(skewness) > {SKEWNESS_THRESHOLD}"),
    "rare_negatives": (
        "negative_share",
        f"negative_share > 0 AND negative_share < {LOW_RATIO_THRESHOLD}",
    ),
    **{
        f"{issue}_values": (f"{issue}_share", f"{issue}_share > 0")
        for issue in ("missing", "infinite", "blank", "padded")
    },
    **{
        f"malformed_{pattern_name}": (
            f"{pattern_name}_share",
            f"meaning = '{pattern_name}_text' AND {pattern_name}_share < 1",
        )
        for pattern_name in TEXT_PATTERNS
    },
}


def build_profile_report(
    df: DataFrame, top_n: int = 5, bins: int = 10, interactions: int = 3
) -> DataFrame:
    """Build a profiling report over all rows of a DataFrame.

    ``interactions`` is the number of most strongly correlated column pairs whose joint
    distribution is reported. Each intermediate summary has only a few rows per column or pair.

    The input is scanned four times: for min/max, moments and quantile sketches; for value and row
    frequencies; for correlations; and for histograms and interactions, which use earlier results.
    """
    if top_n < 1:
        raise ValueError(f"a report shows at least one top value, not {top_n}")
    stats_df, counts_df, correlations_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(_compute_numeric_statistics(df), "statistics"),
        lambda: materialize(_get_top_values(df, top_n), "top-values"),
        lambda: materialize(compute_correlations(df), "correlations"),
    )
    overview_df = _compute_overview(counts_df, len(df.columns))
    top_values_df = counts_df.filter(col("column_name") != ROW_FINGERPRINT_COLUMN)
    top_value_finding = _build_finding(
        "top_value", "position", "row_count", "value", when="isnotnull(value)"
    )
    sections = [
        _evaluate_findings(overview_df, _build_table_findings(overview_df)),
        _evaluate_findings(
            _build_column_summary(stats_df, top_values_df), _build_column_findings()
        ),
        _evaluate_findings(top_values_df, [top_value_finding]),
        _evaluate_findings(correlations_df, _build_correlation_findings()),
    ]
    if numeric_stats := stats_df.filter(isnotnull("minimum")).collect():
        pairs = _get_top_correlated_pairs(correlations_df, interactions)
        sections.append(_compute_distributions(df, numeric_stats, pairs, bins))
    return union_all(sections)


def _compute_overview(counts_df: DataFrame, column_count: int) -> DataFrame:
    def fingerprint_sum_sql(expr: str) -> str:
        return f"zeroifnull(sum({expr}) FILTER (WHERE column_name = '{ROW_FINGERPRINT_COLUMN}'))"

    total_cells = f"{fingerprint_sum_sql('value_count')} * {column_count + 1}"
    agg_exprs = {
        "row_count": fingerprint_sum_sql("value_count"),
        "column_count": str(column_count),
        "missing_cells": f"{total_cells} - zeroifnull(sum(value_count))",
        "duplicate_rows": fingerprint_sum_sql("value_count - distinct_count"),
    }
    return counts_df.filter("position = 1").agg(*as_columns(agg_exprs))


def _compute_numeric_statistics(df: DataFrame) -> DataFrame:
    """Return each column's data type and ``NUMERIC_STATISTICS`` (null for non-numeric columns)."""

    def build_agg_exprs(field: StructField) -> NamedExpressions:
        value_expr = finite_or_null(
            quoted(field.name) if isinstance(field.dataType, NumericType) else "NULL"
        )
        stat_exprs = {
            name: template.format(x=value_expr)
            for name, template in NUMERIC_STATISTICS.items()
        }
        return {
            "data_type": string_literal(field.dataType.simpleString()),
            **stat_exprs,
        }

    return aggregate_per_column(ensure_parallelism(df), build_agg_exprs)


def _get_top_values(df: DataFrame, top_n: int) -> DataFrame:
    """Return each column's most frequent values, joined with statistics over the whole column."""
    fingerprint = concat_ws(
        " ", *(F.hex(row_hash(df.columns, seed)) for seed in (1, 2))
    )
    frequencies_df = compute_value_frequencies(
        ensure_parallelism(df).withColumn(ROW_FINGERPRINT_COLUMN, fingerprint)
    )
    is_text = isnull("number") & (col("column_name") != ROW_FINGERPRINT_COLUMN)
    stats_df = (
        frequencies_df.withColumn("text", F.when(is_text, col("value")))
        .groupBy("column_name")
        .agg(*as_columns(VALUE_STATISTICS | TEXT_STATISTICS))
    )
    sort_order = [isnull("value"), desc("row_count"), col("value")]
    top_values_df = top_n_per_group(frequencies_df, ["column_name"], sort_order, top_n)
    return top_values_df.join(broadcast(stats_df), "column_name")


def _build_column_summary(stats_df: DataFrame, top_values_df: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {string_literal(semantic_type)}"
        for semantic_type, condition in SEMANTIC_TYPE_RULES.items()
    )
    return (
        stats_df.join(top_values_df.filter("position = 1"), "column_name", "left")
        .fillna(0, ["value_count", "distinct_count"])
        .withColumn("is_text", F.expr("data_type = 'string'"))
        .withColumn(
            "mostly_distinct",
            F.expr(f"distinct_count >= {HIGH_RATIO_THRESHOLD} * value_count"),
        )
        .withColumn("meaning", F.expr(f"CASE {when_clauses} ELSE 'other' END"))
    )


def _get_top_correlated_pairs(
    correlations_df: DataFrame, top_n: int
) -> list[tuple[str, str]]:
    ranked_df = correlations_df.dropna().orderBy(
        F.abs("correlation").desc(), "column_a", "column_b"
    )
    return [(pair.column_a, pair.column_b) for pair in ranked_df.take(top_n)]


def _compute_distributions(
    df: DataFrame, numeric_stats: list[Row], pairs: list[tuple[str, str]], bins: int
) -> DataFrame:
    """Compute numeric column histograms and the joint distributions of ``pairs`` in one pass."""
    quartile_exprs = {
        row.column_name: bucket_index_sql(
            row.column_name, [row.percent_25, row.percent_50, row.percent_75]
        )
        for row in numeric_stats
    }
    histogram_defaults = {"other": "NULL", "other_bin": "0"}
    bin_structs = [
        bin_exprs(row.column_name, row.minimum, row.maximum, bins) | histogram_defaults
        for row in numeric_stats
    ]
    for a, b in pairs:
        pair_names = {"column_name": string_literal(a), "other": string_literal(b)}
        bin_structs.append(
            bin_structs[0]
            | pair_names
            | {"bin": quartile_exprs[a], "other_bin": quartile_exprs[b]}
        )
    binned_df = df.selectExpr(f"inline({array_of_structs(bin_structs)})").dropna(
        subset=["bin", "other_bin"]
    )
    bin_label = f"format_string('%s to %s', {', '.join(bin_edge_exprs(bins).values())})"
    quartile_label = "format_string('quarter %d with quarter %d', bin, other_bin)"
    findings = [
        _build_finding(
            "histogram", "bin", "row_count", bin_label, when="isnull(other)"
        ),
        _build_finding(
            "interaction", "other", "row_count", quartile_label, when="isnotnull(other)"
        ),
    ]
    return _evaluate_findings(
        materialize(count_rows(binned_df, *binned_df.columns), "bins"), findings
    )


def _build_table_findings(overview_df: DataFrame) -> Iterator[NamedExpressions]:
    for metric in overview_df.columns:
        yield _build_finding("overview", string_literal(metric), metric, column="NULL")
    yield _build_finding(
        "alert", "'duplicate_rows'", "nullif(duplicate_rows, 0)", column="NULL"
    )


def _build_column_findings() -> Iterator[NamedExpressions]:
    yield _build_finding("meaning", "meaning", detail="data_type", when="true")
    for metric in (*VALUE_STATISTICS, *NUMERIC_STATISTICS):
        yield _build_finding("statistic", string_literal(metric), metric)
    for metric in TEXT_STATISTICS:
        yield _build_finding(
            "text", string_literal(metric), f"if(is_text, {metric}, NULL)"
        )
    for name, (metric, condition) in ALERT_RULES.items():
        yield _build_finding("alert", string_literal(name), metric, when=condition)


def _build_correlation_findings() -> Iterator[NamedExpressions]:
    is_highly_correlated = f"abs(correlation) >= {CORRELATION_THRESHOLD}"
    yield _build_finding("correlation", "column_b", "correlation", column="column_a")
    yield _build_finding(
        "alert",
        "'high_correlation'",
        "correlation",
        "column_b",
        is_highly_correlated,
        "column_a",
    )


def _build_finding(
    section: str,
    item: str,
    value: str = "NULL",
    detail: str = "NULL",
    when: str | None = None,
    column: str = "column_name",
) -> NamedExpressions:
    """Build the SQL expressions for one report row, to be evaluated against a summary DataFrame.

    The row is included if ``when`` is true or, by default, if ``value`` is not null.
    """
    return {
        "section": string_literal(section),
        "column_name": f"string({column})",
        "item": f"string({item})",
        "value": f"double({value})",
        "detail": f"string({detail})",
        "shown": when or f"isnotnull({value})",
    }


def _evaluate_findings(
    summary_df: DataFrame, findings: Iterable[NamedExpressions]
) -> DataFrame:
    return (
        summary_df.selectExpr(f"inline({array_of_structs(findings)})")
        .filter("shown")
        .drop("shown")
    )
