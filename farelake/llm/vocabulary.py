"""Helpers for loading tokenizer vocabularies and indexing them in a trie."""

import os
from collections.abc import Iterable

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

ROOT_STATE = 0


def default_piece_model() -> str:
    """Return the path to the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_PIECE_MODEL)


def get_normal_pieces(model) -> dict[str, int]:
    """Map the text of each non-special piece in a ``SentencePieceProcessor`` to its ID."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }


def build_trie(keys: Iterable[bytes]) -> tuple[dict[bytes, int], dict[int, int]]:
    """Build a trie and return its prefix-to-state map (shortest prefix first) and its edges.

    The transition from ``state`` on ``byte`` is keyed by ``state << 8 | byte``.
    """
    prefixes = {key[:length] for key in keys for length in range(len(key) + 1)} | {b""}
    states = {
        prefix: state for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
    }
    edges = {
        states[prefix[:-1]] << 8 | prefix[-1]: state
        for prefix, state in states.items()
        if prefix
    }
    return states, edges
