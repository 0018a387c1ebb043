import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from farelake.llm.fingerprints import (
    DIGEST_DIGITS,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from farelake.llm.terms import distinct_terms
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text, words
from tests.support import collect_sorted_rows

TEXTS = [f"The {generate_text(200, seed)}, only{seed}." for seed in range(200)]


def get_terms_in_idf_range(texts):
    doc_frequencies = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text.lower()))
    )
    n = len(texts)
    return {
        term
        for term, count in doc_frequencies.items()
        if 0.2 <= math.log(n / count, n) <= 0.8
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents(spark, TEXTS))


def compute_similarities(spark, lexicon, original, candidates):
    pairs = make_documents(spark, candidates).withColumn("original", lit(original))
    fingerprinted = add_fingerprints(
        pairs, lexicon, {"text": "one", "original": "other"}
    )
    return [
        score
        for _, score in collect_sorted_rows(
            fingerprinted.select("doc_id", fingerprint_similarity("one", "other"))
        )
    ]


def test_lexicon_matches_terms_in_idf_range(spark, lexicon):
    expected = make_documents(spark, [" ".join(get_terms_in_idf_range(TEXTS))]).select(
        distinct_terms("text")
    )
    assert [
        term for (term,) in collect_sorted_rows(lexicon.select("term"))
    ] == expected.first()[0]


def test_fingerprints_match_iff_lexicon_terms_match(spark, lexicon):
    lexicon_terms = get_terms_in_idf_range(TEXTS)
    a, b, c = sorted(lexicon_terms)[:3]
    texts = [
        f"{a} {b}",
        f"The {b.upper()}, “{a}” {b} only7",
        f"{a} {b} {c}",
        f"{c}\n{a}",
        a,
    ]
    rows = collect_sorted_rows(
        add_fingerprints(make_documents(spark, texts), lexicon).select(
            "text", "fingerprint"
        )
    )
    for (left_text, left_fp), (right_text, right_fp) in combinations(rows, 2):
        term_sets = [
            lexicon_terms & set(re.findall(r"\w+", text.lower()))
            for text in (left_text, right_text)
        ]
        assert (left_fp == right_fp) == (term_sets[0] == term_sets[1])
        assert (left_fp[:DIGEST_DIGITS] == right_fp[:DIGEST_DIGITS]) == (
            left_fp == right_fp
        )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    original = words(400, "original")
    replacements = words(400, "other")
    edited_texts = [
        " ".join(replacements[:count] + original[count:])
        for count in (0, 4, 40, 200, 400)
    ]
    similarities = compute_similarities(
        spark, lexicon, " ".join(original), edited_texts
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.6 and similarities[-1] < 0.1


def test_texts_without_lexicon_terms_are_similar_only_if_equal(spark, lexicon):
    assert compute_similarities(spark, lexicon, "", [None, "", "the", TEXTS[0]]) == [
        1,
        1,
        0,
        0,
    ]


def test_joined_and_broadcast_lexicons_agree_on_edge_cases_and_long_texts(
    spark, lexicon
):
    long_prefix = "the " * 300_000
    docs = make_documents(
        spark, [long_prefix + TEXTS[1], *TEXTS[1:20], *make_edge_case_rows()]
    )
    broadcast_df, joined_df = (
        add_fingerprints(docs, lexicon, broadcast_terms=n) for n in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns == [*docs.columns, "fingerprint"]
    assert (
        collect_sorted_rows(broadcast_df) == collect_sorted_rows(joined_df)
        and broadcast_df.count() == docs.count()
    )
    assert (
        broadcast_df.filter("doc_id IN (0, 1)").select("fingerprint").distinct().count()
        == 1
    )


def test_empty_input_produces_no_fingerprints(spark):
    docs = make_documents(spark, [])
    assert collect_sorted_rows(add_fingerprints(docs, build_lexicon(docs))) == []
