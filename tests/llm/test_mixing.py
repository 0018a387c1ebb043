import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import expr, lit

from farelake.llm import queries
from farelake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from farelake.operators.layout import count_partition_rows
from farelake.sources.inline import create_inline_table
from farelake.sources.tables import load_raw_table
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def poisson_pmf(k, mean):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def make_numbered_documents(spark, num_docs, source_expr, num_partitions=4):
    ids_df = spark.range(num_docs, numPartitions=num_partitions)
    return ids_df.selectExpr(
        "id AS doc_id", "string(id) AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    cases = [
        (u, mean)
        for u in (1e-9, 0.2, 0.5, 0.93, 1 - 1e-7)
        for mean in (1e-6, 0.7, 9.0, 5e3)
    ]
    df = create_inline_table(spark, cases, "u double, mean double")
    for u, mean, actual in collect_sorted_rows(
        df.select("*", poisson_quantile(df.u, df["mean"]))
    ):
        cdf = accumulate(poisson_pmf(k, mean) for k in count())
        assert actual == next(
            k for k, probability in enumerate(cdf) if probability >= u
        )


def test_mix_matches_source_weights_with_poisson_copy_counts(spark):
    docs = make_numbered_documents(
        spark, 30_000, "array('hot', 'hot', 'hot', 'rare', NULL, 'unwanted')[id % 6]"
    )
    rates_df = compute_sampling_rates(
        docs, {"hot": 1, "rare": 2, None: 1, "absent": 5}, epochs=2
    )
    mixed_rows = collect_sorted_rows(mix_sources(docs, rates_df))
    source_counts = Counter(row[2] for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"hot": 15_000, "rare": 30_000, None: 15_000}, rel=0.03
    )
    copy_histogram = Counter(
        Counter(row[0] for row in mixed_rows if row[2] == "hot").values()
    )
    for k in (1, 2, 3):
        assert copy_histogram[k] == pytest.approx(15_000 * poisson_pmf(k, 1), rel=0.1)


def test_sampling_rates_support_custom_size_and_temperature(spark):
    docs = make_numbered_documents(spark, 10, "if(id < 9, 'many', 'long')")
    rates_df = compute_sampling_rates(
        docs, temperature=2, size=expr("if(doc_id < 9, 1, 81)")
    )
    expected = [("long", 0.75, 0.75 * 90 / 81), ("many", 0.25, 2.5)]
    assert_same_rows(
        collect_sorted_rows(rates_df.select("source", "share", "rate")), expected
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    def collect_mix(num_partitions, seed):
        docs = make_numbered_documents(
            spark, 2000, "string(id DIV 1500)", num_partitions
        )
        return mix_sources(docs, compute_sampling_rates(docs), seed=seed).collect()

    baseline = collect_mix(1, seed=0)
    assert [row.shuffle_key for row in baseline] == sorted(
        {row.shuffle_key for row in baseline}
    )
    assert baseline == collect_mix(7, seed=0) != collect_mix(1, seed=1)


def test_heavily_upsampled_document_does_not_skew_partitions(spark):
    docs = make_numbered_documents(spark, 1, "'tiny'")
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=40_000))
    sizes = [size for _, size in collect_sorted_rows(count_partition_rows(mixed_df))]
    assert sum(sizes) == pytest.approx(40_000, rel=0.02) and max(sizes) < 1.2 * min(
        sizes
    )
    assert collect_sorted_rows(mixed_df.select("copy_no")) == [
        (copy_no,) for copy_no in range(sum(sizes))
    ]


def test_mix_preserves_edge_case_rows_and_all_columns(spark):
    docs = make_documents(
        spark, [*make_edge_case_rows(), (1, generate_text(100_000, 1))]
    )
    docs = docs.withColumn("source", lit(None).cast("string"))
    mixed_df = mix_sources(
        docs.withColumn("copy_no", lit("x")), compute_sampling_rates(docs, epochs=20)
    )
    assert mixed_df.columns == [*docs.columns, "copy_no", "shuffle_key"]
    assert {row[:-2] for row in collect_sorted_rows(mixed_df)} == set(
        collect_sorted_rows(docs)
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_numbered_documents(spark, 0, "'none'")
    assert collect_sorted_rows(mix_sources(docs, compute_sampling_rates(docs))) == []


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        compute_sampling_rates(make_numbered_documents(spark, 1, "'a'"), {"a": -1})


def test_query_samples_about_one_epoch_of_unchanged_documents(spark, data_dir):
    input_rows = set(collect_sorted_rows(load_raw_table(spark, data_dir, "documents")))
    mixed_rows = collect_sorted_rows(queries.mixed_documents(spark, data_dir))
    assert {row[:-2] for row in mixed_rows} <= input_rows
    assert len(mixed_rows) == pytest.approx(len(input_rows), rel=0.1)
