from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, desc_nulls_last, expr

from farelake.operators import aggregates, compare, layout, ordering, reshape
from farelake.operators.inspection import explain_plan
from farelake.operators.sampling import sample_rows
from farelake.sources.inline import create_empty_table, create_inline_table
from farelake.sources.tables import load_table
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def make_single_column_table(spark, values, schema):
    return create_inline_table(spark, ([value] for value in values), schema)


def test_aggregate_by_selects_functions_by_name(spark):
    df = create_inline_table(
        spark, [("a", 1), ("a", 4), (None, None)], "`the.group` string, v int"
    )
    aggregated_df = aggregates.aggregate_by(df, "the.group", "v", ["avg", "count"])
    assert aggregated_df.columns == ["the.group", "v_avg", "v_count"]
    assert collect_sorted_rows(aggregated_df) == [(None, None, 0), ("a", 2.5, 2)]
    with pytest.raises(ValueError, match="median"):
        aggregates.aggregate_by(df, "the.group", "v", ["median"])


@pytest.mark.parametrize(
    "single_sort_bytes", [0, 2**30], ids=["sorted_files", "one_task"]
)
def test_value_counts_break_ties_by_value_with_nulls_last(
    spark, monkeypatch, single_sort_bytes
):
    monkeypatch.setattr(ordering, "SINGLE_SORT_BYTES", single_sort_bytes)
    df = make_single_column_table(spark, [5, 5, 5, None, None, 2, 2, 10, 9], "v int")
    counts_df = aggregates.value_counts(df, "v")
    assert collect_sorted_rows(counts_df) == [
        (None, 2, 3),
        (2, 2, 2),
        (5, 3, 1),
        (9, 1, 4),
        (10, 1, 5),
    ]


def test_top_values_applies_partial_limit_before_shuffle(spark):
    df = make_single_column_table(
        spark, ["b", "b", None, None, "é", "Z", "", "z"], "`it's` string"
    )
    top_df = aggregates.top_values(df, ["it's"], 3)
    expected = [(1, "b", 2, 0.25), (2, "", 1, 0.125), (3, "Z", 1, 0.125)]
    assert collect_sorted_rows(top_df.drop("column_name")) == expected
    assert "3, Partial" in explain_plan(top_df)
    assert (2, None, 2) in collect_sorted_rows(
        aggregates.top_values(df, ["it's"], 3, count_nulls=True).drop(
            "column_name", "share"
        )
    )


def test_top_n_per_group_supports_limit_above_session_threshold(spark):
    df = spark.range(60_000).selectExpr("id", "id < 100 AS small")
    top_df = ordering.top_n_per_group(df, ["small"], [desc("id")], 2_000)
    expected = [(n, True, 100 - n) for n in range(100)]
    assert collect_sorted_rows(top_df) == expected + [
        (n, False, 60_000 - n) for n in range(58_000, 60_000)
    ]


def test_write_sorted_balances_files_with_skewed_sort_key(spark, tmp_path):
    df = spark.range(6_000).selectExpr(
        "id", "if(id % 2 = 0, 50, nullif(id % 101, 0)) AS v"
    )
    stored_df = ordering.write_sorted(
        df, str(tmp_path), [desc_nulls_last("v")], files=12
    )
    files = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("*.parquet"))
    ]
    rows = [(row["id"], row["v"]) for file in files for row in file]
    assert rows == sorted(rows, key=lambda row: -(row[1] or 0))
    assert max(map(len, files)) < 1_000
    assert collect_sorted_rows(ordering.with_stored_position(stored_df)) == [
        (position, *row) for position, row in enumerate(rows, start=1)
    ]


def test_sampling_depends_only_on_rows_and_seed(spark):
    df = spark.range(2_000).selectExpr("nullif(id % 700, 5) AS v")
    sampled_rows = collect_sorted_rows(sample_rows(df, 50, seed=1))
    assert len(sampled_rows) == 50
    assert sampled_rows == collect_sorted_rows(
        sample_rows(df.repartition(3).sortWithinPartitions("v"), 50, seed=1)
    )
    assert sampled_rows != collect_sorted_rows(sample_rows(df, 50, seed=2))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS v")
    sampled_counts = Counter(collect_sorted_rows(sample_rows(df, 900)))
    assert 240 < sampled_counts.pop((None,)) < 360
    assert set(sampled_counts.values()) == {1}


def test_sample_size_can_exceed_one_million_rows(spark):
    sampled_df = sample_rows(spark.range(1_200_000), 1_000_001)
    assert collect_sorted_rows(
        sampled_df.selectExpr("count(*)", "count(DISTINCT id)")
    ) == [(1_000_001, 1_000_001)]


def test_sampling_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    df = make_single_column_table(spark, [1.0, 1.0, NAN, None], "v double")
    assert_same_rows(collect_sorted_rows(sample_rows(df, 10)), collect_sorted_rows(df))
    assert sample_rows(create_empty_table(spark, "v int"), 10).isEmpty()


def test_tables_are_compared_as_multisets(spark):
    actual_df = make_single_column_table(spark, [1.0, 1.0, 1.0, NAN, None], "v double")
    expected_df = make_single_column_table(spark, [None, NAN, NAN, 1.0], "v double")
    diff_df = compare.table_difference(actual_df, expected_df)
    assert_same_rows(
        collect_sorted_rows(diff_df), [(1.0, "actual", 2), (NAN, "expected", 1)]
    )
    compare.assert_tables_equal(actual_df, actual_df.orderBy("v"))
    with pytest.raises(AssertionError, match="surplus=2"):
        compare.assert_tables_equal(actual_df, expected_df)


def test_comparison_requires_matching_schemas_ignoring_nullability(spark):
    compare.assert_tables_equal(
        spark.range(1), make_single_column_table(spark, [0], "id bigint")
    )
    for schema in ("id int", "other bigint"):
        with pytest.raises(ValueError, match="columns differ"):
            compare.table_difference(
                spark.range(1), make_single_column_table(spark, [0], schema)
            )


def test_flatten_names_columns_by_field_path(spark):
    nested_df = spark.sql("""
        SELECT 1 AS a_b, named_struct('b', 2, 'B', 3, 'c', named_struct('d.e', array(4))) AS a,
               CAST(NULL AS struct<y: int>) AS x
    """)
    flat_df = reshape.flatten(nested_df)
    assert flat_df.first().asDict() == {
        "a_b": 1,
        "a_b_2": 2,
        "a_B_3": 3,
        "a_c_d.e": [4],
        "x_y": None,
    }


def test_column_names_are_normalized(spark):
    raw_df = spark.sql("SELECT 1 AS ` Currency (Mode) `, 2 AS `User ID`, 3 AS user_id")
    normalized_df = reshape.normalize_column_names(raw_df)
    assert normalized_df.columns == ["currency_mode", "user_id", "user_id_2"]


def test_clean_missing_is_idempotent(spark):
    raw_rows = [(NAN, NAN, "NaN"), (1.5, None, None)]
    df = create_inline_table(spark, raw_rows, "a float, b double, c string")
    cleaned_df = reshape.clean_missing(df, {"b": 0})
    assert cleaned_df.dtypes == df.dtypes
    assert collect_sorted_rows(cleaned_df) == [(None, 0.0, "NaN"), (1.5, 0.0, None)]
    assert collect_sorted_rows(
        reshape.clean_missing(cleaned_df, {"b": 0})
    ) == collect_sorted_rows(cleaned_df)
    with pytest.raises(ValueError, match="unknown columns: d"):
        reshape.clean_missing(df, {"d": 0})


def test_audit_columns_are_deterministic(spark):
    keyed_df = reshape.with_random_key(spark.range(200), "user_id", 3)
    assert {user_id for _, user_id in collect_sorted_rows(keyed_df)} == {1, 2, 3}
    shuffled_df = spark.range(200).repartition(3)
    assert collect_sorted_rows(
        reshape.with_random_key(shuffled_df, "user_id", 3)
    ) == collect_sorted_rows(keyed_df)
    with pytest.raises(ValueError, match="time zone"):
        reshape.with_load_time(keyed_df, datetime(2024, 7, 5))


def test_rebalance_report_includes_empty_partitions(spark):
    sizes = collect_sorted_rows(
        layout.rebalance_report(spark.range(3, numPartitions=1), 6, 2)
    )
    expected_partitions = [
        ("merged", 0),
        ("merged", 1),
        *(("spread", index) for index in range(6)),
    ]
    assert [row[:2] for row in sizes] == expected_partitions
    assert sorted(row[2] for row in sizes[2:]) == [0, 0, 0, 1, 1, 1]


def test_partition_count_scales_with_cores_and_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert layout.plan_partition_count(spark.range(10), pieces_per_core=4) == 4 * cores
    assert layout.plan_partition_count(spark.range(10**6), piece_bytes=800) == 10_000


def test_ensure_parallelism_repartitions_only_medium_tables_with_few_files(
    spark, data_dir, monkeypatch
):
    files_df = load_table(spark, data_dir, "landing_files")
    assert layout.ensure_parallelism(files_df) is files_df
    monkeypatch.setattr(layout, "SMALL_TABLE_BYTES", 0)
    partition_sizes_df = layout.count_partition_rows(
        layout.ensure_parallelism(files_df)
    )
    assert partition_sizes_df.count() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(layout, "PIECE_BYTES", 1)
    assert layout.ensure_parallelism(files_df) is files_df


@pytest.mark.parametrize("where", layout.STORAGE_LEVELS)
def test_cached_table_is_unpersisted_on_error(spark, where):
    df = spark.range(17)
    with pytest.raises(KeyError), layout.kept(df, where):
        assert df.storageLevel.useMemory == (where == "memory")
        raise KeyError
    assert not df.storageLevel.useDisk


def test_small_cached_aggregate_is_coalesced_to_one_partition(spark):
    with layout.kept(spark.range(99).groupBy(expr("id % 40")).count()) as counts_df:
        assert collect_sorted_rows(layout.count_partition_rows(counts_df)) == [(0, 40)]
