import random
from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from farelake.llm import queries, sql, suffixes
from farelake.llm.repeats import remove_repeats, find_repeats
from farelake.session import session_settings
from tests.llm.corpora import (
    open_corpus_database,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(corpus, depth):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - depth + 1):
            first_doc_by_window.setdefault(data[start : start + depth], doc_id)
    for doc_id, data in texts:
        removal_mask = [False] * len(data)
        for start in range(len(data) - depth + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + depth]] < doc_id
            ):
                removal_mask[start : start + depth] = [True] * depth
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], remaining_bytes


def make_overlapping_corpus():
    rng = random.Random(3)
    passage = generate_text(30, "passage")
    texts = [
        f"{generate_text(seed % 9, seed)} {passage} {generate_text(seed % 7, -seed)}"
        for seed in range(60)
    ]
    texts += [
        "ab" * 400,
        "ba" * 90,
        "x" * 49,
        "x" * 50,
        "x" * 777,
        passage * 3,
        "é😀" * 40,
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(6)]
    # The first two texts concatenate to the third; matches must not cross document boundaries.
    texts += ["p" * 30, "q" * 30, "p" * 30 + "q" * 30]
    ids = rng.sample(range(-100, 100), len(texts))
    return [
        *zip(ids, texts),
        *make_edge_case_rows(),
        (500, passage),
        (500, generate_text(40, 5)),
        (None, passage),
    ]


def test_query_matches_reference_sql(spark, sample):
    corpus_db = open_corpus_database(sample.folder)
    corpus_db.check(
        queries.repeated_passages(spark, corpus_db.folder), sql.REPEATED_PASSAGES_SQL
    )


@pytest.mark.parametrize(
    "depth, block_bytes", [(50, 1 << 20), (50, 300), (13, 700), (3, 5000)]
)
def test_spans_match_brute_force_across_block_sizes(spark, depth, block_bytes):
    corpus = make_overlapping_corpus()
    repeats_df = find_repeats(
        make_documents(spark, corpus), depth=depth, block_bytes=block_bytes
    )
    assert_same_rows(collect_sorted_rows(repeats_df), list(brute_force(corpus, depth)))


def test_bucket_split_across_arrow_batches_matches_brute_force(spark, monkeypatch):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    monkeypatch.setattr("farelake.llm.repeat_search.GATHERED_BYTES", 1)
    corpus = make_overlapping_corpus()
    with session_settings(spark, small_batch_conf):
        repeats_df = find_repeats(make_documents(spark, corpus), block_bytes=400)
    assert_same_rows(collect_sorted_rows(repeats_df), list(brute_force(corpus, 50)))


def test_searches_long_text_without_truncation(spark):
    long_text = generate_text(40_000, "long")
    corpus = [(1, long_text[-70:]), (2, long_text), (3, long_text[5:] + "tail")]
    repeats_df = find_repeats(make_documents(spark, corpus), block_bytes=50_000)
    assert_same_rows(collect_sorted_rows(repeats_df), list(brute_force(corpus, 50)))


def test_remove_repeats_preserves_valid_utf8_and_all_columns(spark):
    passage = generate_text(20, "passage")
    # The repeated span ends mid-character: é and è share their first UTF-8 byte.
    docs = make_documents(
        spark, [f"{passage}é", f"<{passage}è>", f" {passage}\n", "", None]
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(0, f"{passage}é"), (1, "<è>"), (3, ""), (4, None)]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_repeats(spark):
    assert collect_sorted_rows(find_repeats(make_documents(spark, []))) == []


@pytest.mark.parametrize("depth", [1, 8, 9, 21])
def test_radix_sort_returns_only_repeated_windows_in_order(depth):
    data = bytes(random.Random(depth).choices([0, 0, 0, 0, 255], k=3000))
    offsets_by_window = defaultdict(set)
    for start in range(len(data) - depth + 1):
        offsets_by_window[data[start : start + depth]].add(start)
    starts = np.arange(len(data) - depth + 1)
    offsets, bounds = suffixes.group_equal_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    expected = [
        offsets_by_window[window]
        for window in sorted(offsets_by_window)
        if len(offsets_by_window[window]) > 1
    ]
    assert [set(offsets[a:b]) for a, b in pairwise(bounds)] == expected


def test_anchor_depends_only_on_its_window():
    data = np.frombuffer(generate_text(15_000, 1).encode(), np.uint8)
    anchors = suffixes.compute_anchors(data, 50)
    for start in (0, suffixes.STRIDE - 1, suffixes.STRIDE, len(data) - 50):
        assert suffixes.compute_anchors(data[start : start + 50], 50).tolist() == [
            anchors[start]
        ]
