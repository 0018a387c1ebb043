import random

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.languages import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from farelake.sources.tables import load_raw_table
from tests.llm.corpora import make_documents, make_labels, make_edge_case_rows
from tests.support import collect_sorted_rows

# Synthetic languages with real language codes. Languages in a family differ by only one syllable.
SYLLABLES = {
    "da": "sk ord hav en øj",
    "no": "sk ord hav en kj",
    "sv": "sk ord hav en äl",
    "es": "la mar co ti ñu",
    "pt": "la mar co ti ão",
    "xx": "ук ло же ни да",
}


def generate_language_text(language, seed, length=40):
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(length))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (code, generate_language_text(code, seed))
        for code in SYLLABLES
        for seed in range(30)
    ]
    labels = [
        *((i, code) for i, (code, _) in enumerate(examples)),
        (1000, "da"),
        (999, None),
    ]
    docs = make_documents(
        spark, [*(text for _, text in examples), *make_edge_case_rows()]
    )
    return fit_language_model(docs, make_labels(spark, labels, "string"), per_label=25)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = queries.predicted_languages(spark, data_dir).filter("held_out")
    labeled_predictions = predictions.join(
        load_raw_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        labeled_predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families.classes == ("germanic", "only xx", "romance")
    assert [classifier.weights.shape[1] for classifier in model.languages.values()] == [
        3,
        1,
        0,
    ]
    predictions = identify_languages(
        make_documents(
            spark, [generate_language_text(code, "new") for code in SYLLABLES]
        ),
        model,
    )
    assert [
        (language, score > 0.5)
        for *_, language, score in collect_sorted_rows(predictions)
    ] == [(code, True) for code in SYLLABLES]


def test_edge_case_rows_get_a_language_only_if_they_contain_letters(spark, model):
    long_text = generate_language_text("es", 1, 2000) + generate_language_text(
        "sv", 1, 200_000
    )
    corpus = [(1, long_text), (2, "12 + 3 €"), *make_edge_case_rows()]
    predictions = collect_sorted_rows(
        identify_languages(make_documents(spark, corpus), model)
    )
    assert len(predictions) == len(corpus) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    language_by_id = {row[0]: row[2] for row in predictions}
    assert language_by_id[1] == "sv"
    for doc_id, text in corpus:
        assert language_by_id[doc_id] in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )


def test_breaks_vote_ties_by_smallest_losing_margin_then_class_order():
    classifier = OneVsOneClassifier(("a", "b", "c"), np.eye(3))
    predictions, _ = classifier.decide(np.array([[0.1, -1.0, 1.0], [0.0, 0.0, 0.0]]))
    assert predictions.tolist() == ["b", "a"]


@pytest.mark.parametrize("texts", [[], ["words"]])
def test_language_is_undetermined_without_training_examples(spark, texts):
    docs = make_documents(spark, texts)
    predictions = identify_languages(
        docs, fit_language_model(docs, make_labels(spark, [], "string"))
    )
    assert collect_sorted_rows(predictions) == [(0, "und", "und", 0.0)] * len(texts)
