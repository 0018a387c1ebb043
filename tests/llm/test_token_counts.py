import random
import re
import string

import pytest
from sentencepiece import SentencePieceProcessor

from farelake.llm import queries
from farelake.llm.token_counts import WordPieceAutomaton, count_tokens, load_word_pieces
from farelake.llm.vocabulary import default_piece_model, get_normal_pieces
from tests.llm.corpora import open_corpus_database, make_documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

PUNCTUATION = re.escape(string.punctuation)
VOCABULARY = [
    "a",
    "abcdx",
    "##b",
    "##c",
    "##cdy",
    "##dz",
    "x",
    "##x",
    "##xx",
    ".",
    "中",
    "##文",
]


def count_wordpiece_tokens(word, vocabulary):
    count = 0
    while word:
        prefix = "##" if count else ""
        match_lengths = [
            n
            for n in range(1, min(len(word), 20) + 1)
            if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, count = word[match_lengths[-1] :], count + 1
    return count


def brute_force(doc_id, text, vocabulary):
    words = re.findall(rf"[{PUNCTUATION}]|[^{PUNCTUATION}\x20\x09-\x0D]+", text or "")
    counts = [count_wordpiece_tokens(word, vocabulary) for word in words]
    return doc_id, len(words), sum(max(count, 1) for count in counts), counts.count(0)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_equal_greedy_longest_match(seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    vocabulary = {rng.choice(["", "##"]) + generate_word(5) for _ in range(40)}
    automaton = WordPieceAutomaton(vocabulary)
    for text in (generate_word(12) for _ in range(500)):
        assert automaton.count(text.encode()) == count_wordpiece_tokens(
            text, vocabulary
        )


def test_edge_cases_and_long_words_match_brute_force(spark, tmp_path):
    (tmp_path / "vocabulary.txt").write_text(
        "\n".join(VOCABULARY) + "\n", encoding="utf-8"
    )
    corpus = [
        *enumerate(["abcdz abcd.abc\vx", "ab", "c", "a.b " * 300_000]),
        *make_edge_case_rows(),
    ]
    automaton = load_word_pieces(str(tmp_path / "vocabulary.txt"))
    expected = [brute_force(*row, set(VOCABULARY)) for row in corpus]
    assert_same_rows(
        collect_sorted_rows(count_tokens(make_documents(spark, corpus), automaton)),
        expected,
    )


def test_query_matches_brute_force(spark, data_dir):
    pieces = get_normal_pieces(SentencePieceProcessor(model_file=default_piece_model()))
    vocabulary = {piece[1:] if piece[0] == " " else f"##{piece}" for piece in pieces}
    vocabulary |= {piece for piece in pieces if len(piece) == 1}
    docs = open_corpus_database(data_dir).records("documents")
    expected = [brute_force(doc["doc_id"], doc["text"], vocabulary) for doc in docs]
    assert_same_rows(
        collect_sorted_rows(queries.token_counts(spark, data_dir)), expected
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_sorted_rows(
            count_tokens(make_documents(spark, []), WordPieceAutomaton(VOCABULARY))
        )
        == []
    )
