import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from farelake.llm import quality_rules as rules
from farelake.llm import queries
from farelake.operators.inspection import explain_plan
from farelake.sources.inline import create_inline_table
from tests.llm.corpora import (
    open_corpus_database,
    make_documents,
    make_labels,
    make_edge_case_rows,
    generate_text,
    split_words,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def exact_binomial_cdf(k, n):
    """Return P(X <= k) for X ~ Binomial(n, 0.05), summing with exact integer arithmetic."""
    return sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, data_dir):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    docs = open_corpus_database(data_dir).records("documents")
    expected = [brute_force(doc["doc_id"], doc["text"]) for doc in docs]
    assert_same_rows(
        collect_sorted_rows(verdicts_df.select("doc_id", *COUNTS)), expected
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(
        queries.load_labels(spark, data_dir, "quality"), "doc_id"
    )
    by_label = labelled_df.where("level > 0 AND NOT base_failed").groupBy("label")
    pass_rates = dict(collect_sorted_rows(by_label.agg(expr("avg(int(kept))"))))
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.1


def test_edge_case_and_long_text_metrics_match_brute_force_without_python_udfs(spark):
    texts = ["a a a", "a a a a", "a b\n\n \n \na b\na b\r\n\va b", "<#>\x85\xa0 |"]
    corpus = [
        *enumerate([*texts, " ".join(words(150_000, 1, vocabulary=90))]),
        *make_edge_case_rows(),
    ]
    metrics_df = rules.compute_text_metrics(make_documents(spark, corpus), lit(None))
    assert_same_rows(
        collect_sorted_rows(metrics_df.select("doc_id", *COUNTS)),
        [brute_force(*r) for r in corpus],
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(metrics_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1000), (700, 20_000)]
    df = create_inline_table(spark, cases, "k long, n long")
    for k, n, actual in collect_sorted_rows(
        df.select("*", rules.binomial_cdf(df.k, df.n, 0.05))
    ):
        assert actual == pytest.approx(exact_binomial_cdf(k, n), rel=1e-9, abs=0)


def test_calibration_selects_strictest_level_supported_by_labels_per_stratum(spark):
    rule = rules.Rule("noise", "noise", lenient=2.0**19, strict=1.0)
    good_doc_noise = {
        "clean": [0] * 100,
        "noisy": [0] * 180 + [3] * 19 + [100],
        "barely": [0] * 79,
    }
    docs = [
        (stratum, noise, 1)
        for stratum, noise_values in good_doc_noise.items()
        for noise in noise_values
    ]
    docs += [(stratum, 2, 0) for stratum in good_doc_noise for _ in range(50)] + [
        ("noisy", 5, 0)
    ] * 2
    records = [(i, stratum, noise, False) for i, (stratum, noise, _) in enumerate(docs)]
    schema = "doc_id long, stratum string, noise int, base_failed boolean"
    # Duplicate every row: if duplicates counted, the smallest stratum would reach significance.
    metrics_df = create_inline_table(spark, records * 2, schema)
    labels = make_labels(spark, [(i, label) for i, (*_, label) in enumerate(docs)])
    # That stratum is significant on its own, but not after Bonferroni correction for three strata.
    assert 0.05 / 3 < exact_binomial_cdf(0, 79) < 0.05
    assert_same_rows(
        collect_sorted_rows(rules.calibrate_levels(metrics_df, labels, rules=[rule])),
        [
            ("clean", 20, 100, 0, 50, exact_binomial_cdf(0, 100)),
            ("noisy", 18, 200, 1, 2, exact_binomial_cdf(1, 200)),
        ],
    )


def test_calibrates_null_stratum(spark):
    corpus = [
        *((i, generate_text(60, i)) for i in range(70)),
        (70, "# | ".join(words(60, 1))),
        *make_edge_case_rows(),
    ]
    labels = make_labels(spark, [*((i, 1) for i in range(70)), (70, None), (None, 1)])
    verdicts_df = rules.apply_rules(make_documents(spark, corpus), labels, lit(None))
    assert (
        verdicts_df.count() == len(corpus) and verdicts_df.where("kept").count() == 73
    )
    assert collect_sorted_rows(
        verdicts_df.where("doc_id = 70").select("failed_rules")
    ) == [(["symbols"],)]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        collect_sorted_rows(
            rules.apply_rules(
                make_documents(spark, []), make_labels(spark, []), "stratum"
            )
        )
        == []
    )
