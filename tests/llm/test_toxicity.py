import math
from pathlib import Path

import pytest

from farelake.llm import queries
from farelake.llm.samples import sample_labelled_texts
from farelake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from farelake.sources.tables import load_raw_table
from tests.llm.corpora import (
    make_documents,
    make_labels,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows

# Made-up insults.
INSULTS = ["Blörk", "snarf"]


def generate_story(seed, insult=None):
    sentences = [words(8, f"{seed} {i}", vocabulary=200) for i in range(6)]
    if insult:
        sentences[seed % 6].insert(3, insult)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_story(i, INSULTS[i % 2] if i < 40 else None) for i in range(200)]
    labels = [(i, int(i < 40)) for i in range(200)] + [
        (None, 1),
        (1000, 1),
        (1001, None),
        (-9, 1),
    ]
    return fit_toxicity_model(
        make_documents(spark, [*texts, *make_edge_case_rows()]),
        make_labels(spark, labels),
    )


def test_query_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    largest_data_dir = str(Path(data_dir).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, largest_data_dir).filter("held_out")
    labelled_df = scored_df.join(
        load_raw_table(spark, largest_data_dir, "labels"), "doc_id"
    )
    # Some low-quality sample texts are labelled toxic but no longer contain any toxic words.
    recall, high_quality_recall, false_positive_rate = labelled_df.selectExpr(
        "avg(predicted) FILTER (WHERE toxic = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
        "avg(predicted) FILTER (WHERE toxic = 0)",
    ).first()
    assert (
        recall >= 0.9 and high_quality_recall >= 0.95 and false_positive_rate <= 0.005
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = "Ça va. You “BLÖRK”, go!? All is well\nsnarf"
    ((_, score, offending),) = collect_sorted_rows(
        score_toxicity(make_documents(spark, [text]), model)
    )
    assert [sentence["text"] for sentence in offending] == [
        " You “BLÖRK”, go!?",
        "snarf",
    ]
    assert all(
        text.encode()[s["start"] : s["end"]].decode() == s["text"] for s in offending
    )
    assert score == pytest.approx(
        1 - math.prod(1 - sentence["score"] for sentence in offending)
    )


def test_length_does_not_inflate_score_and_last_sentence_is_scored(spark, model):
    long_text = ". ".join(words(200_000, 1, vocabulary=200))
    clean, toxic = collect_sorted_rows(
        score_toxicity(make_documents(spark, [long_text, f"{long_text} snarf"]), model)
    )
    assert clean[1:] == (0, []) and toxic[1] > 0.5


def test_edge_case_rows_score_zero_and_keep_all_columns(spark, model):
    docs = make_documents(spark, [*make_edge_case_rows(), (1, "snarf"), (1, "snarf")])
    non_toxic_df = score_toxicity(docs, model).filter(
        "score = 0 AND size(offending) = 0"
    )
    assert non_toxic_df.count() == len(make_edge_case_rows())
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        make_documents(spark, make_edge_case_rows())
    )


@pytest.mark.parametrize("texts", [[], ["snarf"] * 5])
def test_empty_or_single_class_training_data_yields_zero_scores(spark, texts):
    docs = make_documents(spark, texts)
    model = fit_toxicity_model(
        docs, make_labels(spark, [(i, 1) for i in range(len(texts))])
    )
    assert collect_sorted_rows(score_toxicity(docs, model).select("score")) == [
        (0,)
    ] * len(texts)


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    texts = [generate_text(3, i) for i in range(400)]
    labels = [(i, int(i < 10)) for i in range(500)]
    single_partition_df, multi_partition_df = (
        sample_labelled_texts(
            make_documents(spark, texts, num_partitions),
            make_labels(spark, labels),
            per_label=30,
        )
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    assert collect_sorted_rows(
        single_partition_df.groupBy("label", "weight").count()
    ) == [(0, 13.0, 30), (1, 1.0, 10)]
