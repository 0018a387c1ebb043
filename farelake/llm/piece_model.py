"""Single-pass SentencePiece tokenization using Aho-Corasick matching and Viterbi decoding.

An Aho-Corasick automaton built from the vocabulary scans the input bytes. At each position, its
output links list the pieces that end there, and each match updates that position's best score.

This is sufficient for unigram models. BPE scores are merge ranks, and maximizing their sum does
not reproduce the merges. For BPE, two pieces may therefore be adjacent only if no merge would
cross their boundary, which allows exactly the model's own segmentation.
"""

import math
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from farelake.llm.vocabulary import (
    ROOT_STATE,
    SPACE_MARK,
    build_trie,
    get_normal_pieces,
)

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

LOG_ZERO = -math.inf
NO_PIECE = -1

# Maximum length of the common prefix reused from the previous segment.
RESUMED_BYTES = 32


class SentencePieceModel:
    """A vocabulary compiled to an automaton. The model prepends ``prefix`` to every text."""

    def __init__(
        self, processor: "SentencePieceProcessor", prefix: str, by_merges: bool
    ):
        self.prefix, self.by_merges = prefix, by_merges
        self.scores = [processor.get_score(piece) for piece in range(len(processor))]
        texts = {piece: text for text, piece in get_normal_pieces(processor).items()}
        self.ranks = {text: self.scores[piece] for piece, text in texts.items()}
        self.spellings = [
            texts.get(piece, "").encode() for piece in range(len(processor))
        ]
        self.stages = {
            piece: self._merge(text) for piece, text in texts.items() if by_merges
        }
        vocab = {
            text.encode(): piece
            for piece, text in texts.items()
            if not by_merges or self.stages[piece][-1] == (LOG_ZERO, text, text)
        }
        unknown_score = min(self.ranks.values()) - UNKNOWN_PENALTY
        for byte in range(256):
            piece = processor.piece_to_id(f"<0x{byte:02X}>")
            self.spellings[piece] = bytes([byte])
            # Apply the penalty once per character: UTF-8 continuation bytes score 0.
            self.scores[piece] = 0.0 if 0x80 <= byte < 0xC0 else unknown_score
            vocab.setdefault(bytes([byte]), piece)
        self.lengths = [len(token) for token in self.spellings]
        self._link(vocab)
        self.inner_pairs = np.zeros(1 << 16, bool)
        self.inner_pairs[
            [a << 8 | b for token in vocab for a, b in pairwise(token)]
        ] = True

    def _link(self, pieces: dict[bytes, int]) -> None:
        """Compute each state's failure link and longest match, and each piece's output link."""
        states, self.edges = build_trie(pieces)
        self.failure, self.longest = [ROOT_STATE] * len(states), [NO_PIECE] * len(
            states
        )
        self.shorter = [NO_PIECE] * len(self.scores)
        for path, state in states.items():
            if len(path) > 1:
                fallback = self.failure[states[path[:-1]]]
                while fallback << 8 | path[-1] not in self.edges:
                    fallback = self.failure[fallback]
                self.failure[state] = self.edges[fallback << 8 | path[-1]]
            suffix_piece = self.longest[self.failure[state]]
            self.longest[state] = pieces.get(path, suffix_piece)
            if path in pieces:
                self.shorter[pieces[path]] = suffix_piece

    def best_paths(self, segments: Iterable[bytes]) -> Iterator[bytes]:
        """Yield the piece ids of each segment's best segmentation, packed as 32-bit integers.

        Results for a prefix shared with the previous segment are reused, so sorted input is fastest.
        """
        edges = self.edges
        failure = self.failure
        longest = self.longest
        output_links = self.shorter
        scores = self.scores
        lengths = self.lengths
        is_bpe = self.by_merges
        # For each position: the automaton's state, the best score, and the last piece on its path.
        trellis = [(ROOT_STATE, 0.0, NO_PIECE)]
        prev_segment = b""
        can_follow = {}
        for segment in segments:
            prefix_len = min(len(prev_segment), RESUMED_BYTES)
            while not segment.startswith(prev_segment[:prefix_len]):
                prefix_len -= 1
            del trellis[prefix_len + 1 :]
            state, prev_segment = trellis[-1][0], segment
            for byte in segment[prefix_len:]:
                while (next_state := edges.get(state << 8 | byte)) is None:
                    state = failure[state]
                state = next_state
                piece = longest[next_state]
                best_score = LOG_ZERO
                best_piece = NO_PIECE
                while piece != NO_PIECE:
                    _, score, prev_piece = trellis[-lengths[piece]]
                    if (pair := prev_piece << 32 | piece) not in can_follow:
                        can_follow[pair] = self._stay_apart(prev_piece, piece)
                    if can_follow[pair] and score + scores[piece] > best_score:
                        best_score = score + scores[piece]
                        best_piece = piece
                        if is_bpe:
                            break
                    piece = output_links[piece]
                trellis.append((state, best_score, best_piece))
            path, end = array("i"), len(segment)
            while end:
                path.append(piece := trellis[end][2])
                end -= lengths[piece]
            yield path[::-1].tobytes()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE fully merges both pieces without merging across their boundary."""
        if left not in self.stages or right not in self.stages:
            return True
        left_stages = self.stages[left]
        right_stages = self.stages[right]
        i = 0
        j = 0
        while i < len(left_stages):
            (left_rank, _, left_last), (right_rank, right_first, _) = (
                left_stages[i],
                right_stages[j],
            )
            if (
                left_rank
                < self.ranks.get(left_last + right_first, LOG_ZERO)
                >= right_rank
            ):
                return False
            i, j = (i + 1, j) if left_rank >= right_rank else (i, j + 1)
        return True

    def _merge(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE on a text and return (next merge rank, first symbol, last symbol) per stage."""
        symbols, stages = list(text), []
        while True:
            ranks = [self.ranks.get(a + b, LOG_ZERO) for a, b in pairwise(symbols)]
            stages.append(
                (rank := max(ranks, default=LOG_ZERO), symbols[0], symbols[-1])
            )
            if rank == LOG_ZERO:
                return stages
            index = ranks.index(rank)
            symbols[index : index + 2] = [
                sys.intern(symbols[index] + symbols[index + 1])
            ]


@cache
def load_piece_model(path: str) -> SentencePieceModel:
    """Load a model file, raising ``ValueError`` if its encoding is not lossless."""
    processor = SentencePieceProcessor(model_file=path)
    probe = " \N{FULLWIDTH LATIN CAPITAL LETTER A}  B\t"
    prefix, found, suffix = (
        processor.normalize(probe).replace(SPACE_MARK, " ").partition(probe)
    )
    if not found or suffix or not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError(
            f"{path} loses text: it normalizes it, or has no byte fallback"
        )
    return SentencePieceModel(processor, prefix, by_merges=not _is_unigram(processor))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
