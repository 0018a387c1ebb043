"""Vectorized text processing within a task, using one UTF-8 byte array for many texts."""

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Intermediate arrays are many times larger than the texts, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 1 << 10

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Leading bytes and sequence lengths of the UTF-8 ranges for punctuation, symbols and emoji.
_SYMBOL_RANGES = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))


class Spans(NamedTuple):
    """Ordered byte ranges; those of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """Concatenated texts, with nulls as empty: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        values = as_objects(texts.cast(pa.large_binary()).fill_null(b""))
        self.offsets = counts_to_bounds([len(value) for value in values])
        self.data = np.frombuffer(b"".join(values), np.uint8)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        table = bytes(byte in characters for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.between("\t", "\r") & (self.data != ord(" ")))

    def terms(self) -> Spans:
        """Return the spans of letters and digits in any script, excluding punctuation."""
        is_term_byte = (
            self.between("a", "z") | self.between("A", "Z") | self.between("0", "9")
        )
        is_term_byte |= self.data >= 0x80
        for prefix, length in _SYMBOL_RANGES:
            symbol_starts = np.flatnonzero(self.data == prefix[0])
            symbol_starts = symbol_starts[
                self.data[symbol_starts + len(prefix) - 1] == prefix[-1]
            ]
            is_term_byte[symbol_starts[:, None] + np.arange(length)] = False
        return self.runs(is_term_byte)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        lengths = spans.ends - spans.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(0, chunk_counts)
        excess_bytes = np.maximum(
            offsets + 8 - np.repeat(lengths, chunk_counts), 0
        ).astype(np.uint64)
        values = (
            uint64_windows(self.data)[np.repeat(spans.starts, chunk_counts) + offsets]
            << 8 * excess_bytes
        )
        salts = (offsets.astype(np.uint64) + excess_bytes + 1) * GOLDEN_RATIO
        return group_sums(mix64(mix64(values) + salts), counts_to_bounds(chunk_counts))


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 64-bit multipliers, each defining a different permutation of hash values."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO + seed % 2**64)
        | 1
    )


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each group; unsigned values wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct values in ascending order, with the new group bounds."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    run_starts = run_bounds(sorted_values, group_indices(bounds))[:-1]
    return sorted_values[run_starts], np.searchsorted(run_starts, bounds)


def as_objects(values: pa.Array) -> list:
    """Convert non-null Arrow values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def as_binaries(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per group of bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def parts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes``; an oversized text ends its chunk."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    for start, end in pairwise(
        run_bounds(counts_to_bounds(sizes)[:-1] // chunk_bytes).tolist()
    ):
        yield texts[start:end]


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps valid UTF-8 texts to one value per text.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each reference.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, parts(texts, chunk_bytes))
            # The Python worker outlives the task and would otherwise retain all memory Arrow allocated.
            pa.default_memory_pool().release_unused()

    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text: udf(make_valid_utf8(text))
