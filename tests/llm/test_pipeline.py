import pytest
from pyspark.sql.functions import coalesce, lit

import corpus_pipeline
from farelake.llm import pieces
from farelake.sources.formats import write_table
from farelake.sources.inline import create_inline_table
from farelake.sources.tables import get_table_path
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

PASSAGE = generate_text(60, "passage")

# "snarf" is a made-up insult.
SEEDED_CORPUS = {
    **{i: f"{generate_text(80, i)}. You snarf." for i in range(20)},
    **{i: generate_text(80, i) for i in range(20, 100)},
    200: generate_text(80, 20),
    201: generate_text(80, 21) + " and more",
    202: f"{generate_text(80, 202)}<{PASSAGE}>",
    203: f"{generate_text(80, 203)}[{PASSAGE}]",
}


def write_corpus(spark, corpus_dir, corpus):
    docs = make_documents(spark, corpus).selectExpr(
        "*",
        "if(doc_id % 2 = 0, 'en', NULL) AS lang",
        "if(doc_id % 3 = 0, 'web', NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    labels = [(doc_id, int(doc_id < 20)) for doc_id, _ in corpus[:100]]
    write_table(
        create_inline_table(spark, labels, "doc_id long, toxic int"),
        get_table_path(corpus_dir, "labels"),
    )
    return write_table(docs, get_table_path(corpus_dir, "documents"))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Return the data directory and a list of the input DataFrame and each stage's output."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_dfs = [
        write_corpus(
            spark, corpus_dir, [*SEEDED_CORPUS.items(), *make_edge_case_rows()]
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], corpus_dir), f"{corpus_dir}/{name}")
        )
    return corpus_dir, stage_dfs


def test_each_filter_removes_only_seeded_content(staged):
    raw, non_toxic, deduplicated, without_repeats = (
        set(collect_sorted_rows(df.select("doc_id", "text"))) for df in staged[1][:4]
    )
    assert non_toxic == raw - {(i, SEEDED_CORPUS[i]) for i in range(20)}
    assert deduplicated == non_toxic - {(i, SEEDED_CORPUS[i]) for i in (200, 201)}
    assert without_repeats == deduplicated - {(203, SEEDED_CORPUS[203])} | {
        (203, f"{generate_text(80, 203)}[]")
    }


def test_intermediate_stages_preserve_document_schema(staged):
    input_df, *intermediate_dfs, _ = staged[1]
    for df in intermediate_dfs:
        assert df.dtypes == input_df.dtypes
        assert df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_tokens_decode_to_mix_of_filtered_documents(spark, staged):
    corpus_dir, (*_, filtered_df, mixed_df, tokenized_df) = staged
    assert (
        set(collect_sorted_rows(mixed_df)) <= set(collect_sorted_rows(filtered_df))
        and len(set(collect_sorted_rows(mixed_df))) < mixed_df.count()
    )
    expected_df = mixed_df.select("doc_id", coalesce("text", lit("")), lit(True))
    assert collect_sorted_rows(
        tokenized_df.select("doc_id", pieces.decode("token_ids"), "round_trip")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(tokenized_df)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
