import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from farelake.functions.columns import row_distribution_hash
from farelake.operators import skew
from farelake.operators.inspection import (
    broadcast_threshold,
    estimated_bytes,
    can_broadcast,
    join_strategies,
    plan_cost,
)
from farelake.operators.joins import (
    JOIN_TYPES,
    JOIN_STRATEGIES,
    join_lookups,
    join_tables,
)
from farelake.operators.layout import count_partition_rows
from farelake.session import session_settings
from farelake.sources.formats import write_table
from farelake.sources.inline import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows

# Covers hot keys (on one side, on both sides, or unmatched), plus rare and null keys.
LEFT = list(enumerate([*"L" * 40, *"B" * 20, *"x" * 15, *"Rabc", "", None, None]))
RIGHT = list(enumerate([*"R" * 40, *"B" * 20, *"y" * 15, *"LLaAd", "", None]))


@pytest.fixture
def sides(spark):
    return (
        create_inline_table(spark, LEFT, "left_no int, key string").coalesce(2),
        create_inline_table(spark, RIGHT, "right_no int, other string").coalesce(2),
    )


def nested_loop_join(join_type):
    pairs = [(a, b) for a in LEFT for b in RIGHT if a[1] is not None and a[1] == b[1]]
    matched_left, matched_right = map(set, zip(*pairs))
    if join_type in ("left", "outer"):
        pairs += [(a, (None, None)) for a in LEFT if a not in matched_left]
    if join_type in ("right", "outer"):
        pairs += [((None, None), b) for b in RIGHT if b not in matched_right]
    return [a + b for a, b in pairs]


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
@pytest.mark.parametrize("kind", JOIN_TYPES)
def test_all_strategies_match_nested_loop_join(sides, kind, strategy):
    joined_df = join_tables(*sides, "key", "other", kind=kind, strategy=strategy)
    assert_same_rows(collect_sorted_rows(joined_df), nested_loop_join(kind))


@pytest.mark.parametrize("spread", [1, 3, 400])
def test_salt_factor_does_not_change_result(sides, spread):
    left_df, right_df = sides
    right_df = right_df.withColumnRenamed("other", "key")
    joined_df = join_tables(
        left_df, right_df, "key", kind="outer", strategy="salted", spread=spread
    )
    expected = [
        (b if m is None else a, m, n) for m, a, n, b in nested_loop_join("outer")
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_splits_only_hot_keys_and_respects_salt_factor(sides):
    left_df, right_df = sides
    splits = skew.plan_hot_key_splits(
        left_df.select("key"), right_df.select("other"), spread=6
    )
    assert {split.key for split in splits} == set("LRBxy")
    assert all(1 < split.left_ways * split.right_ways <= 6 for split in splits)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("payload", ["id", "0"], ids=["different_rows", "copies"])
def test_hot_key_is_distributed_across_partitions(spark, hot_key, payload):
    range_df = spark.range(60_000, numPartitions=40)
    fact_df = range_df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", f"{payload} AS payload"
    )
    lookup_df = spark.range(60_000).toDF("key")
    fixed_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, fixed_shuffle_conf):
        partition_sizes = dict(
            count_partition_rows(
                join_tables(fact_df, lookup_df, "key", kind="left")
            ).collect()
        )
    assert sum(partition_sizes.values()) == 60_000
    assert max(partition_sizes.values()) < 6_000


def test_distribution_hash_is_independent_of_row_order_within_partitions(spark):
    df = spark.range(100, numPartitions=2)
    reversed_df = df.sortWithinPartitions(desc("id"))
    hash_col = row_distribution_hash(df.schema).alias("scatter")
    assert collect_sorted_rows(df.select("id", hash_col)) == collect_sorted_rows(
        reversed_df.select("id", hash_col)
    )


@pytest.mark.parametrize("strategy", ["broadcast", "sort_merge", "shuffle_hash"])
def test_plan_uses_requested_join_strategy(sides, strategy):
    unsalted_df = join_tables(*sides, "key", "other", strategy=strategy, spread=1)
    assert join_strategies(unsalted_df) == [strategy]
    assert (
        join_strategies(join_tables(*sides, "key", "other", strategy=strategy))[0]
        == strategy
    )


def test_broadcast_falls_back_to_sort_merge_above_threshold(sides, caplog):
    joined_df = join_tables(
        *sides, "key", "other", strategy="broadcast", broadcast_bytes=100
    )
    assert join_strategies(joined_df)[0] == "sort_merge"
    assert "can be broadcast" in caplog.text


def test_highly_compressed_fact_table_is_not_broadcast(spark, tmp_path):
    fact_df = write_table(
        spark.range(10_000_000).selectExpr("id % 100 AS key"), str(tmp_path)
    )
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "id AS value")
    assert estimated_bytes(fact_df) < broadcast_threshold(spark) and not can_broadcast(
        fact_df
    )
    total_df = join_lookups(
        fact_df, [(lookup_df, "key")], kind="inner", unique=True
    ).agg(F.sum("value"))
    assert total_df.collect()[0][0] == 100_000 * sum(range(100))
    assert plan_cost(total_df).most_broadcast_rows <= 100


def test_lookup_order_does_not_change_result(spark):
    fact_df = create_inline_table(
        spark, [(1, 1), (1, 9), (None, 2), (9, 9)], "store int, land int"
    )
    stores_df = create_inline_table(
        spark, [(1, "a"), (1, "b"), (None, "c")], "store int, shop string"
    )
    countries_df = create_inline_table(
        spark, [(1, "x"), (2, "y")], "land int, country string"
    )
    lookups = [(stores_df, "store"), (countries_df, "land")]
    forward_rows, reverse_rows = (
        collect_sorted_rows(
            join_lookups(fact_df, order).select("store", "land", "shop", "country")
        )
        for order in (lookups, lookups[::-1])
    )
    assert forward_rows == reverse_rows and len(forward_rows) == 6


@pytest.mark.parametrize("kind, count", [("left", 3), ("inner", 2)])
def test_large_lookup_is_not_shuffled_for_small_fact_table(spark, kind, count):
    fact_df = create_inline_table(spark, [(5,), (5,), (-1,)], "id bigint")
    lookup_df = spark.range(50_000).groupBy("id").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        enriched_df = join_lookups(fact_df, [(lookup_df, "id")], kind=kind, unique=True)
        assert len(enriched_df.collect()) == count
    assert plan_cost(enriched_df).shuffle_rows < 20


@pytest.mark.parametrize("choice", [{"kind": "cross"}, {"strategy": "fastest"}])
def test_rejects_unknown_join_type_or_strategy(sides, choice):
    with pytest.raises(ValueError, match="unknown join"):
        join_tables(*sides, "key", "other", **choice)
