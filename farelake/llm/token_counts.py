"""Linear-time WordPiece token counting without materializing the tokens.

Implements the longest-match automaton of Song et al., "Fast WordPiece Tokenization" (2021). When
the trie has no edge for the next byte, a failure link leads to the state for the remainder of the
match, and the number of tokens popped along that link is precomputed. No byte is read twice.
"""

import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from farelake.llm import texts as tx
from farelake.llm.vocabulary import (
    ROOT_STATE,
    build_trie,
    default_piece_model,
    get_normal_pieces,
)

CONTINUATION_MARK = "##"

# Represents the continuation marker in the trie, since this byte never occurs in valid UTF-8.
_CONTINUATION_BYTE = b"\xff"


class WordPieceAutomaton:
    """Longest-match automaton for a vocabulary whose continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = {
            (
                _CONTINUATION_BYTE + piece.removeprefix(CONTINUATION_MARK).encode()
                if piece.startswith(CONTINUATION_MARK)
                else piece.encode()
            )
            for piece in vocabulary
        }
        states, self.edges = build_trie(pieces | {_CONTINUATION_BYTE})
        self.between_pieces = states[_CONTINUATION_BYTE]
        self.failure = [None] * len(states)
        self.popped = [0] * len(states)
        for path, state in states.items():
            if state in (ROOT_STATE, self.between_pieces):
                continue
            if path in pieces:
                self.failure[state], self.popped[state] = self.between_pieces, 1
                continue
            parent = states[path[:-1]]
            fallback = self.failure[parent]
            popped = self.popped[parent]
            while fallback is not None and fallback << 8 | path[-1] not in self.edges:
                fallback, popped = (
                    self.failure[fallback],
                    popped + self.popped[fallback],
                )
            if fallback is not None:
                self.failure[state], self.popped[state] = (
                    self.edges[fallback << 8 | path[-1]],
                    popped,
                )

    def count(self, word: bytes) -> int:
        """Count a word's pieces under greedy longest matching; return 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        state, num_tokens = ROOT_STATE, 0
        for byte in word:
            while state << 8 | byte not in edges:
                state, num_tokens = failure[state], num_tokens + popped[state]
                if state is None:
                    return 0
            state = edges[state << 8 | byte]
        while state is not None and state != self.between_pieces:
            state, num_tokens = failure[state], num_tokens + popped[state]
        return 0 if state is None else num_tokens


@cache
def load_word_pieces(path: str) -> WordPieceAutomaton:
    """Load a vocabulary file with one piece per line, or convert a SentencePiece ``.model``.

    For a SentencePiece model, space-prefixed pieces and all single characters can start a word,
    and pieces without a leading space become continuation pieces.
    """
    if not path.endswith(".model"):
        return WordPieceAutomaton(Path(path).read_text(encoding="utf-8").split("\n"))
    pieces = get_normal_pieces(SentencePieceProcessor(model_file=path))
    word_pieces = [
        piece[1:] if piece[0] == " " else CONTINUATION_MARK + piece for piece in pieces
    ]
    return WordPieceAutomaton(
        word_pieces + [piece for piece in pieces if len(piece) == 1]
    )


def count_tokens(
    docs: DataFrame, vocabulary: WordPieceAutomaton | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a word. Case is preserved.
    A word that cannot be tokenized counts as one unknown token; there is no maximum word length.
    Null and empty texts have zero counts. Null ids and duplicate rows are processed normally, other
    columns are ignored, and empty input gives empty output.
    """
    vocabulary = vocabulary or load_word_pieces(default_piece_model())

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        buffer = tx.TextBuffer(texts)
        is_space = buffer.among(string.whitespace.encode())
        is_delimiter = is_space | buffer.among(string.punctuation.encode())
        is_boundary = np.append(is_delimiter, True) | np.append(True, is_delimiter)
        is_boundary[buffer.offsets] = True
        starts = np.flatnonzero(np.append(is_boundary[:-1][~is_space], True))
        words = tx.as_binaries(buffer.data[~is_space], starts).dictionary_encode()
        piece_counts = np.fromiter(
            map(vocabulary.count, tx.as_objects(words.dictionary)), np.int64
        )
        piece_counts = piece_counts[words.indices.to_numpy()]
        bounds = np.searchsorted(
            np.flatnonzero(is_boundary[:-1] & ~is_space), buffer.offsets
        )
        return tx.as_struct(
            n_words=np.diff(bounds),
            n_tokens=tx.group_sums(np.maximum(piece_counts, 1), bounds),
            n_unknown=tx.group_sums(piece_counts == 0, bounds),
        )

    counts = tx.text_udf(
        count_batch_tokens, "n_words long, n_tokens long, n_unknown long"
    )("text")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
