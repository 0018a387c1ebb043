import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import quality_ranking as ranking
from farelake.llm import queries
from farelake.sources.inline import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir)
    assert scored_df.filter(
        "predicted != int(score >= 0.3) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    labels = queries.load_labels(spark, data_dir, "quality")
    labelled_df = scored_df.filter("held_out").join(labels, "doc_id")
    pass_rates = dict(
        collect_sorted_rows(labelled_df.groupBy("label").avg("predicted"))
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1


def test_learns_ranking_from_adjacent_pairwise_preferences(spark):
    texts = [
        generate_text(100 - 10 * noise_level, noise_level) + " ###" * 10 * noise_level
        for noise_level in range(8)
    ]
    docs = make_documents(spark, texts)
    pairs = [
        *((noise_level, noise_level + 1) for noise_level in range(7)),
        (None, 1),
        (7, 99),
    ]
    weights = ranking.fit_ranking(
        docs, create_inline_table(spark, pairs, "winner long, loser long")
    )
    strengths = [
        strength
        for _, strength in collect_sorted_rows(ranking.rank_documents(docs, weights))
    ]
    assert strengths == sorted(set(strengths), reverse=True)


def test_pairs_each_sampled_document_with_opposite_label(spark):
    labels = make_labels(
        spark, [*((i, int(i >= 5)) for i in range(100)), (None, 1), (200, None)]
    )
    pairs = collect_sorted_rows(
        ranking.preferences_from_labels(labels, per_label=20, opponents=3)
    )
    assert len(pairs) == (20 + 5) * 3 and all(
        winner >= 5 > loser for winner, loser in pairs
    )
    assert len({winner for winner, _ in pairs}) == 20


@pytest.mark.parametrize(
    "share, dropped", [(0, 0), (0.2, 2), (0.35, 2), (0.5, 6), (1, 10)]
)
def test_cutoff_uses_nearest_quantile_without_splitting_ties(spark, share, dropped):
    strengths = [-3.0, -1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 256.0]
    ranked_df = create_inline_table(
        spark, enumerate(strengths), "doc_id long, strength double"
    )
    rows = collect_sorted_rows(
        ranking.apply_quantile_cutoff(ranked_df, share, pass_mark=0.3)
    )
    assert [kept for *_, kept in rows] == [i >= dropped for i in range(10)]
    assert all((score >= 0.3) == kept for _, _, score, kept in rows)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a a", "a\na", generate_text(50, 1)]
    unbatched_features = [
        ranking.extract_text_features(pa.array([text], pa.string()))[0]
        for text in texts
    ]
    assert np.array_equal(
        ranking.extract_text_features(pa.array(texts)), unbatched_features
    )


def test_ranks_edge_cases_and_long_texts_without_truncation(spark):
    long_text = generate_text(200_000, 1)
    corpus = [(1, long_text), (2, long_text + " ###" * 20_000), *make_edge_case_rows()]
    weights = np.ones(ranking.extract_text_features(pa.array([""])).shape[1])
    ranked_rows = collect_sorted_rows(
        ranking.rank_documents(make_documents(spark, corpus), weights)
    )
    strength_by_id = dict(ranked_rows)
    assert len(ranked_rows) == len(corpus) and strength_by_id[1] != strength_by_id[2]
    assert strength_by_id[1000] == strength_by_id[1001] == 0


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_keeps_all_documents_when_labels_are_empty(spark, texts):
    docs = make_documents(spark, texts)
    labels = make_labels(spark, [])
    weights = ranking.fit_ranking(docs, ranking.preferences_from_labels(labels))
    ranked_df = ranking.rank_documents(docs, weights)
    result_df = ranking.apply_quantile_cutoff(
        ranked_df, ranking.estimate_low_quality_fraction(ranked_df, labels)
    )
    assert collect_sorted_rows(result_df.select("kept")) == [(True,)] * len(texts)
