import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from farelake.llm import queries, shingles, sql
from farelake.llm.components import connected_components
from farelake.llm.confirmation import JaccardVerifier
from farelake.llm.forest import LSHForest, find_candidate_pairs
from farelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from farelake.sources.inline import create_inline_table
from farelake.sources.workspace import scratch
from tests.llm.corpora import (
    open_corpus_database,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingle_set(text):
    tokens = split_words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def find_connected_components(edges):
    root = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute_force(corpus, threshold):
    shingled_docs = [(doc_id, shingle_set(text)) for doc_id, text in corpus]
    valid_docs = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingled_docs
        if doc_shingles and doc_id is not None
    ]
    root = find_connected_components(
        [
            (id_a, id_b)
            for (id_a, a), (id_b, b) in combinations(valid_docs, 2)
            if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
        ]
    )
    return [
        (i, len(doc_shingles), root.get(i, i), root.get(i, i) == i)
        for i, doc_shingles in shingled_docs
    ]


def apply_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


def append_unique_words(text, num_words, tag):
    return " ".join([text, *(f"own{tag}x{i}" for i in range(num_words))])


def test_query_matches_reference_sql(spark, data_dir):
    open_corpus_database(data_dir).check(
        queries.near_duplicates(spark, data_dir), sql.NEAR_DUPLICATE_GROUPS_SQL
    )


def test_edge_cases_ties_chains_and_long_texts_match_brute_force(spark):
    long = words(60_000, "long")
    chain = words(400, "chain")
    tie = words(24, "tie")
    corpus = [
        *make_edge_case_rows(),
        *[
            (-5, "Two Words"),
            (2**62, "two\twords\n"),
            (3, "ÉCOLE"),
            (4, "éCOLE"),
            (5, ""),
        ],
        *[
            (6, " ".join(long)),
            (7, apply_edits(long, 500, 1)),
            (8, " ".join(long[:30_000])),
        ],
        # Doc 11 shares 16 of doc 10's 20 shingles (exactly the threshold); doc 12 shares only 12.
        *[(10, " ".join(tie)), (11, " ".join(tie[:20])), (12, " ".join(tie[8:]))],
        *[
            (13, generate_text(40, "a")),
            (13, generate_text(40, "b")),
            (14, generate_text(40, "a")),
            (15, generate_text(41, "b")),
        ],
        (None, generate_text(40, "a")),
        *[(100 - step, " ".join(chain[10 * step :][:150])) for step in range(20)],
    ]
    groups_df = near_duplicate_groups(make_documents(spark, corpus))
    assert_same_rows(collect_sorted_rows(groups_df), brute_force(corpus, 0.8))


def test_splitting_large_cluster_preserves_near_threshold_matches(spark):
    original = words(120, "crowd")
    texts = [apply_edits(original, seed % 6, seed) for seed in range(300)]
    texts += [text + " more" for text in texts[::7]] + [
        generate_text(80, seed) for seed in range(100)
    ]
    corpus = list(enumerate(reversed(texts)))
    expected = brute_force(corpus, 0.85)
    assert 150 < len({row[2] for row in expected}) < 350
    groups_df = near_duplicate_groups(
        make_documents(spark, corpus), similarity=0.85, block_shingles=20_000
    )
    assert_same_rows(collect_sorted_rows(groups_df), expected)


def test_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    template = generate_text(100, "template")
    texts = [f"{template} {generate_text(12, seed)}" for seed in range(400)]
    # The pages are below the threshold pairwise, but both shorter documents match every page.
    corpus = list(enumerate([*texts, template, generate_text(101, "template")]))
    tile_counts = []
    original_confirm = JaccardVerifier._confirm

    def confirm_spy(verifier, members_df, tiles):
        tile_counts.append(members_df.select(F.sum(size(tiles))).first()[0])
        return original_confirm(verifier, members_df, tiles)

    monkeypatch.setattr(JaccardVerifier, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(
        make_documents(spark, corpus), similarity=0.85, block_shingles=10_000
    )
    assert_same_rows(collect_sorted_rows(groups_df), brute_force(corpus, 0.85))
    assert sum(tile_counts) < 3 * len(corpus)


def test_finds_duplicate_pair_among_thousands_of_templated_pages(spark):
    template = generate_text(200, "template")
    pages = [append_unique_words(template, 100, page) for page in range(20_000)]
    # The pair shares 196 of 226 shingles, but hundreds of other pages also have each of its
    # common signature prefixes.
    pair = [
        (page, append_unique_words(template, 15, page)) for page in (20_018, 20_019)
    ]
    groups_df = near_duplicate_groups(
        make_documents(spark, pages + pair), similarity=0.85
    )
    assert groups_df.count() == 20_002
    assert collect_sorted_rows(groups_df.filter("NOT kept")) == [
        (20_019, 211, 20_018, False)
    ]


def test_finds_duplicate_pair_when_large_bucket_shrinks_before_max_depth(spark):
    template = generate_text(200, 6)
    forest = LSHForest(trees=4, depth=64, least_depth=1)
    corpus = [
        (page, append_unique_words(template, 15 if page < 2 else 100, page))
        for page in range(300)
    ]
    expected = brute_force(corpus, 0.85)
    assert [row[0] for row in expected if not row[3]] == [1]
    groups_df = near_duplicate_groups(
        make_documents(spark, corpus), similarity=0.85, forest=forest
    )
    assert_same_rows(collect_sorted_rows(groups_df), expected)


def test_duplicated_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    template = generate_text(100, "template")
    texts = [
        append_unique_words(template, num_words, page)
        for page in range(200)
        for num_words in (80, 81)
    ]
    tile_counts = []
    original_confirm = JaccardVerifier._confirm

    def confirm_spy(verifier, members_df, tiles):
        tile_counts.append(members_df.select(explode(tiles)).count())
        return original_confirm(verifier, members_df, tiles)

    monkeypatch.setattr(JaccardVerifier, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), similarity=0.85, block_shingles=10_000
    )
    assert_same_rows(
        collect_sorted_rows(groups_df), brute_force(enumerate(texts), 0.85)
    )
    assert sum(tile_counts) < 2 * len(texts)


def test_copies_matching_only_the_original_form_one_group(spark):
    # With this text, many copies have no neighbour with a similar enough signature in any tree.
    original = generate_text(200, 13)
    texts = [
        original,
        *(append_unique_words(original, 34, copy) for copy in range(5000)),
    ]
    shingle_sets = [shingle_set(text) for text in texts]
    shared = [
        shingle
        for shingle, n in Counter(
            s for doc_shingles in shingle_sets for s in doc_shingles
        ).items()
        if n > 1
    ]
    incidence = np.array(
        [
            [shingle in doc_shingles for shingle in shared]
            for doc_shingles in shingle_sets
        ],
        np.float32,
    )
    intersections = incidence @ incidence.T
    sizes = np.array([len(doc_shingles) for doc_shingles in shingle_sets], np.float32)
    edges = np.argwhere(
        np.triu(20 * intersections >= 17 * (sizes[:, None] + sizes - intersections), 1)
    )
    assert edges.tolist() == [[0, copy] for copy in range(1, len(texts))]
    groups_df = near_duplicate_groups(make_documents(spark, texts), similarity=0.85)
    assert groups_df.filter("kept").count() == 1
    assert_same_rows(
        collect_sorted_rows(groups_df),
        [
            (i, len(doc_shingles), 0, i == 0)
            for i, doc_shingles in enumerate(shingle_sets)
        ],
    )


def test_deduplication_keeps_first_document_per_group_with_all_columns(spark):
    docs = make_documents(
        spark, [generate_text(50, 1), generate_text(50, 2), generate_text(51, 1), None]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("doc_id != 2")
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(near_duplicate_groups(make_documents(spark, []))) == []


def test_region_depth_adapts_to_bucket_size():
    forest = LSHForest(depth=4, least_depth=2, region_size=3)
    common_prefixes = np.array([2, 0, 3, 3, 2, 3, 1, 4, 4, 4])
    assert forest.region_depths(common_prefixes).tolist() == [
        2,
        2,
        3,
        3,
        3,
        3,
        3,
        5,
        5,
        5,
        5,
    ]


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    forest = LSHForest()
    original = words(200, "crowd")
    texts = pa.array([apply_edits(original, 2, seed) for seed in range(2000)])
    signatures = shingles.signatures(texts, 5, forest.signature_length, 1).field(
        "signature"
    )
    signatures_df = create_inline_table(
        spark, enumerate(signatures.to_pylist()), "doc_id long, signature binary"
    )
    assert (
        2000
        <= find_candidate_pairs(forest, signatures_df, 0.8).count()
        <= 2000 * 2 * forest.trees
    )


def test_intersection_sizes_are_exact_for_rare_and_frequent_shingles():
    texts = [apply_edits(words(60, seed % 2), seed % 5, seed) for seed in range(50)]
    intersections = shingles.pairwise_intersection_sizes(
        *shingles.shingle_sets(pa.array(texts), 5)
    )
    for (i, left), (j, right) in combinations(enumerate(map(shingle_set, texts)), 2):
        assert intersections[i, j] == len(left & right)


def test_finds_connected_components_without_loading_all_edges_in_one_task(spark):
    path = random.Random(1).sample(range(-500, 500), 24)
    edges = [
        *zip(path, path[1:]),
        *((600, leaf) for leaf in range(590, 640)),
        (900, 901),
    ]
    with scratch(spark, "test") as materialize:
        actual = collect_sorted_rows(
            connected_components(
                create_inline_table(spark, edges, "a long, b long"), materialize, 30
            )
        )
    assert actual == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "options", [{"similarity": 0}, {"similarity": 1.1}, {"width": 0}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        near_duplicate_groups(make_documents(spark, []), **options)
