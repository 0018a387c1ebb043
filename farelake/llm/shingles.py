"""Word shingle sets, their MinHash signatures and their exact intersection sizes."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm import texts as tx

SIGNATURE_SCHEMA = "n_shingles long, set_key binary, signature binary"

# Shingles shared by more texts than this are cheaper to count by matrix product than pairwise.
SMALL_BATCH_TEXTS = 16
MATRIX_COLUMNS = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, with per-text bounds.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    buffer = tx.TextBuffer(pc.ascii_lower(texts))
    words = buffer.words()
    word_hashes = buffer.hashes(words)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = tx.concat_ranges(words.bounds[:-1], shingle_counts)
    text_ends = np.repeat(words.bounds[1:], shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(tx.hash_multipliers(width, seed=0)):
        shingle_hashes += (
            word_hashes.take(starts + offset, mode="clip")
            * multiplier
            * (starts + offset < text_ends)
        )
    return tx.distinct(tx.mix64(shingle_hashes), tx.counts_to_bounds(shingle_counts))


def shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    """Return ``shingle_sets`` as one list of signed 64-bit hashes per text."""
    values, bounds = shingle_sets(texts, width)
    return tx.as_lists(values.view(np.int64), bounds)


def signatures(texts: pa.Array, width: int, length: int, seed: int) -> pa.StructArray:
    """Return a ``SIGNATURE_SCHEMA`` struct per text; ``set_key`` uniquely identifies its shingle set.

    The MinHash signature stores two bytes of the minimum hash under each of ``length`` permutations.
    """
    values, bounds = shingle_sets(texts, width)
    sizes = np.diff(bounds)
    hashes32 = (values >> 32).astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(sizes), length), np.uint32)
    for column, multiplier in enumerate(
        tx.hash_multipliers(length, seed).astype(np.uint32)
    ):
        min_hashes[non_empty, column] = np.minimum.reduceat(
            hashes32 * multiplier, bounds[non_empty]
        )
    truncated_hashes = tx.mix64(min_hashes.astype(np.uint64)).astype(np.uint16)
    keys = [
        hashlib.sha256(values[a:b]).digest()[:16] for a, b in pairwise(bounds.tolist())
    ]
    return tx.as_struct(
        n_shingles=sizes,
        set_key=pa.array(keys, pa.binary()),
        signature=tx.as_binaries(
            truncated_hashes, np.arange(len(sizes) + 1) * 2 * length
        ),
    )


def pairwise_intersection_sizes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i < j`` at ``[i, j]``, and 0 elsewhere."""
    order = np.argsort(values, kind="stable")
    set_ids = tx.group_indices(bounds)[order]
    posting_bounds = tx.run_bounds(values[order])
    doc_freqs = np.diff(posting_bounds)
    intersection_sizes = np.zeros((len(bounds) - 1,) * 2, np.int32)

    rare = np.flatnonzero((doc_freqs > 1) & (doc_freqs <= SMALL_BATCH_TEXTS))
    for distance in range(1, SMALL_BATCH_TEXTS):
        rare = rare[doc_freqs[rare] > distance]
        if not len(rare):
            break
        left_indices = tx.concat_ranges(
            posting_bounds[rare], doc_freqs[rare] - distance
        )
        np.add.at(
            intersection_sizes,
            (set_ids[left_indices], set_ids[left_indices + distance]),
            np.int32(1),
        )

    frequent = np.flatnonzero(doc_freqs > SMALL_BATCH_TEXTS)
    for start in range(0, len(frequent), MATRIX_COLUMNS):
        batch = frequent[start : start + MATRIX_COLUMNS]
        incidence = np.zeros((len(intersection_sizes), len(batch)), np.float32)
        rows = set_ids[tx.concat_ranges(posting_bounds[batch], doc_freqs[batch])]
        incidence[rows, tx.group_indices(tx.counts_to_bounds(doc_freqs[batch]))] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return np.triu(intersection_sizes, 1)
