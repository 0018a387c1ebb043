"""SentencePiece encoding and decoding of text columns.

All functions are row-wise, so duplicate rows, extra columns and empty tables need no special
handling. Runtime is linear in text length. See ``piece_model`` for the algorithm.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from farelake.llm import texts as tx
from farelake.llm.piece_model import SentencePieceModel, load_piece_model
from farelake.llm.vocabulary import default_piece_model

# Larger chunks have a higher fraction of duplicate segments, which are encoded only once.
CHUNK_BYTES = 4 << 20

ENCODING_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"


def encode(text: Column | str, model_path: str | None = None) -> Column:
    """Encode text as piece ids without BOS/EOS tokens. Null or empty text gives an empty array.

    Out-of-vocabulary characters use byte fallback. So does a literal space marker, which keeps
    the round trip lossless. Invalid UTF-8 bytes are read as the replacement character.
    Ties between segmentations are broken in favor of the longest last piece.
    """
    return tx.text_udf(_load_codec(model_path).encode, "array<int>", CHUNK_BYTES)(text)


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text, preserving nulls. Ids with no text are skipped."""
    codec = _load_codec(model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


def encode_and_verify(text: Column | str, model_path: str | None = None) -> Column:
    """Return a struct of ``token_ids``, ``n_tokens``, and whether the ids decode to the input."""
    codec = _load_codec(model_path)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        is_lossless = pc.equal(codec.decode(ids), texts.fill_null("").cast(pa.binary()))
        counts = ids.value_lengths().cast(pa.int64())
        return tx.as_struct(token_ids=ids, n_tokens=counts, round_trip=is_lossless)

    return tx.text_udf(encode_and_verify_batch, ENCODING_SCHEMA, CHUNK_BYTES)(text)


@dataclass(frozen=True)
class _Codec:
    """A SentencePiece encoder and decoder for Arrow arrays."""

    model: SentencePieceModel

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries no piece can span, and encode each distinct segment once."""
        prefixed = pc.binary_join_element_wise(
            self.model.prefix, texts.cast(pa.string()), ""
        )
        buffer = tx.TextBuffer(pc.if_else(pc.equal(texts, ""), None, prefixed))
        byte_pairs = buffer.data[:-1].astype(np.uint16) << 8 | buffer.data[1:]
        is_boundary = np.ones(len(buffer.data) + 1, bool)
        is_boundary[1:-1] = ~self.model.inner_pairs[byte_pairs]
        is_boundary[buffer.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = tx.as_binaries(buffer.data, boundaries).dictionary_encode()
        order = pc.sort_indices(segments.dictionary).to_numpy()
        paths = self.model.best_paths(tx.as_objects(segments.dictionary.take(order)))
        encoded = (
            pa.array(paths, pa.binary()).take(np.argsort(order)).take(segments.indices)
        )
        paths_by_text = tx.as_lists(
            encoded, np.searchsorted(boundaries, buffer.offsets)
        )
        packed = tx.TextBuffer(pc.binary_join(paths_by_text, b""))
        return tx.as_lists(packed.data.view(np.int32), packed.offsets // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes and strip the model's prefix."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.model.spellings)
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        bounds = tx.counts_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(tx.as_lists(piece_bytes, bounds), b"")
        stripped = pc.binary_replace_slice(joined, 0, len(self.model.prefix), b"")
        texts = pc.if_else(pc.starts_with(joined, self.model.prefix), stripped, joined)
        return pc.if_else(id_lists.is_valid(), texts, None)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.model.spellings, b""], pa.binary())


def _load_codec(model_path: str | None) -> _Codec:
    return _Codec(load_piece_model(model_path or default_piece_model()))
