"""Distributed search for byte windows that also occur in an earlier document.

This is a suffix array truncated at the window depth: suffixes are radix-sorted on that many
bytes, and the groups of equal prefixes are exactly the repeated windows. Shuffling one row per
suffix would move fifty times the corpus size, so the sort is distributed as follows:

1. Pack the texts into compressed *blocks*.
2. Shuffle only the *anchors*, which act as the leading radix digit of each suffix (see
   ``suffixes.compute_anchors``). Prune suffixes whose anchor occurs in no other text.
3. Sort the remaining suffixes within each block and keep only the earliest of each group.
4. Shuffle those to their anchor's *bucket* and sort again; adjacent suffixes share their bytes.
   Suffixes with a skewed anchor are partitioned by the hash of their full window instead.
5. Shuffle the positions that duplicate an earlier document back to their block.

Hashes are used only to co-locate candidates. Equality is always checked on the bytes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm import suffixes
from farelake.llm import texts as tx
from farelake.session import get_shuffle_parallelism
from farelake.sources.workspace import Materializer

BLOCK_BYTES = 2 << 20
BUCKETS_PER_TASK = 4

# Target bucket sizes, measured in blocks' worth of anchors and of suffixes.
ANCHOR_BUCKET_BLOCKS = 8
SUFFIX_BUCKET_BLOCKS = 1 / 3

# Buckets are processed in batches of this size; a typical bucket fits in one batch.
GATHERED_BYTES = 16 << 20

# Smaller payloads are not worth compressing.
MIN_COMPRESSION_BYTES = 256

_Batches = Iterator[pa.RecordBatch]

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_PACKED_FIELDS = {"size": pa.int32(), "packed": pa.binary()}
_RUN_FIELDS = {"block": pa.int64(), "starts": _INTS, "counts": _INTS}

# Metadata for each text chunk in a block: its source document, offset in the text, and length.
_CHUNK_FIELDS = {
    "doc_ids": _LONGS,
    "text_keys": _LONGS,
    "origins": _LONGS,
    "lengths": _LONGS,
}
_BLOCK_SCHEMA = pa.schema(_CHUNK_FIELDS | _PACKED_FIELDS)
_ANCHOR_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "first": pa.int64(),
        "tags": _INTS,
        "loads": _INTS,
    }
)
_SHARED_ANCHOR_SCHEMA = pa.schema(
    {"block": pa.int64(), "places": _INTS, "load": pa.int64(), "crowded": pa.bool_()}
)
# "twins" are repeats within a document; each inherits the result of its representative in "leaders".
_DUPLICATE_SCHEMA = pa.schema(_RUN_FIELDS | {"twins": _INTS, "leaders": _INTS})
_SUFFIX_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *_DUPLICATE_SCHEMA,
        ("doc_ids", _LONGS),
        *_PACKED_FIELDS.items(),
    ]
)
_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_key", "start", "end"], pa.int64())
)

# Blocks are already compressed, and each one is large enough to fill a Parquet page.
_BLOCK_WRITE_OPTIONS = {"compression": "none", "parquet.page.size.row.check.min": "1"}


def find_repeated_ranges(
    texts: DataFrame, depth: int, materialize: Materializer, block_bytes: int
) -> DataFrame:
    """Return the repeated byte ranges (``start``, ``end``) for each ``doc_id`` and ``text_key``.

    ``texts`` must have those two key columns and a binary ``text`` column. Ranges may be adjacent
    or overlap, but a range that starts later also ends later.
    """
    spark = texts.sparkSession
    eligible_texts = texts.where(
        col("doc_id").isNotNull() & (octet_length("text") >= depth)
    )
    packed = eligible_texts.select("doc_id", "text_key", "text").mapInArrow(
        lambda batches: _pack_blocks(batches, depth, block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = materialize(
        packed.withColumn("block", monotonically_increasing_id()),
        **_BLOCK_WRITE_OPTIONS
    )
    total_bytes = blocks.agg(zeroifnull(F.sum("size"))).first()[0]
    min_buckets = BUCKETS_PER_TASK * get_shuffle_parallelism(spark)
    num_buckets = max(
        math.ceil(total_bytes / block_bytes / ANCHOR_BUCKET_BLOCKS), min_buckets
    )
    suffixes_per_bucket = block_bytes * SUFFIX_BUCKET_BLOCKS
    search = _RepeatSearch(
        depth,
        num_buckets,
        crowd=max(min(total_bytes / min_buckets, suffixes_per_bucket) / depth, 2),
    )

    anchors = blocks.mapInArrow(search.list_anchors, from_arrow_schema(_ANCHOR_SCHEMA))
    shared_anchors = materialize(
        _apply_per_bucket(anchors, search.find_shared, _SHARED_ANCHOR_SCHEMA)
    )
    estimated_suffixes = shared_anchors.agg(zeroifnull(F.sum("load"))).first()[0] * max(
        depth / 4, 1
    )
    search = replace(
        search,
        buckets=max(math.ceil(estimated_suffixes / suffixes_per_bucket), min_buckets),
    )
    candidates = _apply_per_block(
        blocks, shared_anchors, search.sort_block, _SUFFIX_SCHEMA
    )
    duplicates = materialize(
        _apply_per_bucket(candidates, search.sort_bucket, _DUPLICATE_SCHEMA)
    )
    return _apply_per_block(
        blocks.drop("packed"), duplicates, search.list_ranges, _RANGE_SCHEMA
    )


def _apply_per_bucket(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    # Spark streams a group only to a function with exactly these type hints.
    def apply(key: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
        return func(key[0].as_py(), _coalesce_batches(batches))

    return df.groupBy("bucket").applyInArrow(apply, from_arrow_schema(schema))


def _coalesce_batches(batches: _Batches) -> _Batches:
    pending, size = [], 0
    for batch in batches:
        if size >= GATHERED_BYTES:
            yield pa.concat_batches(pending)
            pending, size = [], 0
        pending.append(batch)
        size += batch.nbytes
    yield pa.concat_batches(pending)


def _apply_per_block(
    blocks: DataFrame, df: DataFrame, func: Callable, schema: pa.Schema
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_rows: func(block, block_rows), from_arrow_schema(schema)
    )


def _pack_blocks(batches: _Batches, depth: int, block_bytes: int) -> _Batches:
    """Pack texts into blocks, using overlapping chunks so that each window is in exactly one."""

    def build_block() -> pa.RecordBatch:
        *columns, texts = zip(*chunks)
        values = [*columns, list(map(len, texts)), size, _compress(b"".join(texts))]
        return pa.record_batch([[value] for value in values], _BLOCK_SCHEMA)

    chunks, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            (doc_id, text_key, text), offset = (cell.as_py() for cell in row), 0
            while offset + depth <= len(text):
                chunk = text[offset : offset + block_bytes - size + depth - 1]
                chunks.append((doc_id, text_key, offset, chunk))
                size, offset = size + len(chunk), offset + len(chunk) - depth + 1
                if size >= block_bytes:
                    yield build_block()
                    chunks, size = [], 0
    if chunks:
        yield build_block()


class _Block:
    """A decompressed block whose windows are grouped into runs with the same anchor."""

    def __init__(self, row: pa.Table | pa.RecordBatch, depth: int):
        self.number = row["block"][0].as_py()
        self.data = _unpack(row)
        self.doc_ids = _flatten_column(row, "doc_ids")
        offsets = tx.counts_to_bounds(_flatten_column(row, "lengths"))
        anchors = suffixes.compute_anchors(self.data, depth)
        chunk_ends = offsets[1:] - depth + 1
        bounds = np.sort(
            np.concatenate([tx.run_bounds(anchors), offsets[:-1], chunk_ends])
        )
        chunk_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = (bounds[:-1] < chunk_ends[chunk_ids]) & (bounds[:-1] < bounds[1:])
        self.starts = bounds[:-1][is_valid]
        self.counts = np.diff(bounds)[is_valid]
        self.pieces = chunk_ids[is_valid]
        # The block's sorted distinct anchors, and each run's index into them.
        self.keys, self.places = np.unique(
            tx.mix64(anchors[self.starts]), return_inverse=True
        )

    def in_several_pieces(self) -> np.ndarray:
        """Return a mask of the anchors that occur in more than one chunk of this block."""
        reference_chunk = np.empty(len(self.keys), np.int64)
        reference_chunk[self.places] = self.pieces
        return np.bincount(self.places, reference_chunk[self.places] != self.pieces) > 0


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side logic for steps 2 to 5. An anchor with more than ``crowd`` runs is skewed."""

    depth: int
    buckets: int
    crowd: float

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)

    def list_anchors(self, batches: _Batches) -> _Batches:
        """Emit the low 32 bits and run counts of each block's anchors, grouped by bucket."""
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = _Block(row, self.depth)
            loads = np.bincount(block.places, 1 + block.counts // self.depth).astype(
                np.int32
            )
            bucket = self._bucket(block.keys)
            bounds = tx.run_bounds(bucket)
            yield _build_record_batch(
                _ANCHOR_SCHEMA,
                bucket=bucket[bounds[:-1]],
                block=np.full(len(bounds) - 1, block.number),
                first=bounds[:-1],
                tags=tx.as_lists(block.keys.astype(np.int32), bounds),
                loads=tx.as_lists(loads, bounds),
            )

    def find_shared(self, _: int, batches: _Batches) -> _Batches:
        """Emit the anchors each block shares with others, flushing skewed ones early to save memory."""

        def build_result(mask: np.ndarray, is_skewed: bool) -> pa.RecordBatch:
            block_ids, anchor_indices, _, loads = pending[:, mask]
            bounds = tx.run_bounds(block_ids)
            return _build_record_batch(
                _SHARED_ANCHOR_SCHEMA,
                block=block_ids[bounds[:-1]],
                places=tx.as_lists(anchor_indices, bounds),
                load=tx.group_sums(loads, bounds),
                crowded=np.full(len(bounds) - 1, is_skewed),
            )

        pending, skewed_tags = np.empty((4, 0), np.int64), np.empty(0, np.int64)
        for batch in batches:
            counts = batch["tags"].value_lengths().to_numpy()
            block_ids = np.repeat(batch["block"].to_numpy(), counts)
            anchor_indices = tx.concat_ranges(batch["first"].to_numpy(), counts)
            incoming = [
                block_ids,
                anchor_indices,
                _flatten_column(batch, "tags"),
                _flatten_column(batch, "loads"),
            ]
            pending = np.hstack([pending, incoming])
            tags, group_ids, tag_counts = np.unique(
                pending[2], return_inverse=True, return_counts=True
            )
            is_skewed = (np.bincount(group_ids, pending[3]) > self.crowd) | np.isin(
                tags, skewed_tags
            )
            skewed_tags = np.union1d(skewed_tags, tags[is_skewed])
            yield build_result(is_skewed[group_ids], True)
            pending, is_shared = (
                pending[:, ~is_skewed[group_ids]],
                tag_counts[group_ids[~is_skewed[group_ids]]] > 1,
            )
        yield build_result(is_shared, False)

    def sort_block(self, row: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Deduplicate suffixes within a block and assign the remaining candidates to buckets."""
        block = _Block(row, self.depth)
        is_shared, is_skewed = np.zeros((2, len(block.keys)), bool)
        is_shared[_flatten_column(shared_anchors, "places")] = True
        is_skewed[
            _flatten_column(shared_anchors.filter(shared_anchors["crowded"]), "places")
        ] = True
        runs = np.flatnonzero((is_shared | block.in_several_pieces())[block.places])
        counts = block.counts[runs]
        anchor_indices = block.places[runs]
        starts = tx.concat_ranges(block.starts[runs], counts)
        doc_ids = np.repeat(block.doc_ids[block.pieces[runs]], counts)
        bucket = np.repeat(self._bucket(block.keys[anchor_indices]), counts)
        if is_skewed.any():
            needs_rehash = np.repeat(is_skewed[anchor_indices], counts)
            window_hashes = suffixes.window_hashes(
                block.data, self.depth, starts[needs_rehash]
            )
            bucket[needs_rehash] = self._bucket(window_hashes)

        duplicates, same_doc_repeats, representatives = _find_duplicate_suffixes(
            block.data, starts, doc_ids, self.depth
        )
        duplicate_starts = np.sort(starts[duplicates])
        bounds = _consecutive_run_bounds(duplicate_starts)
        local_duplicates = _build_record_batch(
            _SUFFIX_SCHEMA,
            bucket=[-1 - block.number],
            block=[block.number],
            starts=[duplicate_starts[bounds[:-1]]],
            counts=[np.diff(bounds)],
            twins=[starts[same_doc_repeats]],
            leaders=[starts[representatives]],
        )
        is_candidate = np.repeat(is_shared[anchor_indices], counts)
        is_candidate[duplicates] = is_candidate[same_doc_repeats] = False
        candidates = self._send(
            block, starts[is_candidate], doc_ids[is_candidate], bucket[is_candidate]
        )
        return pa.Table.from_batches([local_duplicates, candidates])

    def _send(
        self, block: _Block, starts: np.ndarray, doc_ids: np.ndarray, bucket: np.ndarray
    ) -> pa.RecordBatch:
        runs = _consecutive_run_bounds(starts, bucket, doc_ids)
        order = np.argsort(bucket[runs[:-1]], kind="stable")
        run_starts = runs[order]
        counts = np.diff(runs)[order]
        bounds = tx.run_bounds(bucket[run_starts])
        offsets = starts[run_starts]
        lengths = counts + self.depth - 1
        data = block.data.tobytes()
        segments = [
            data[a:b] for a, b in zip(offsets.tolist(), (offsets + lengths).tolist())
        ]
        return _build_record_batch(
            _SUFFIX_SCHEMA,
            bucket=bucket[run_starts[bounds[:-1]]],
            block=np.full(len(bounds) - 1, block.number),
            starts=tx.as_lists(offsets, bounds),
            counts=tx.as_lists(counts, bounds),
            doc_ids=tx.as_lists(doc_ids[run_starts], bounds),
            size=tx.group_sums(lengths, bounds),
            packed=[
                _compress(b"".join(segments[a:b])) for a, b in pairwise(bounds.tolist())
            ],
        )

    def sort_bucket(self, bucket: int, batches: _Batches) -> _Batches:
        """Emit suffixes that duplicate an earlier document, buffering only the rest across batches."""
        if bucket < 0:
            # Negative bucket ids carry duplicates already found within a block; pass them through.
            yield from (
                local_duplicates.select(_DUPLICATE_SCHEMA.names)
                for local_duplicates in batches
            )
            return
        # For each suffix: its offset in data, document id, block id and position in that block.
        data = np.zeros(self.depth, np.uint8)
        candidates = np.empty((4, 0), np.int64)
        for batch in batches:
            data = sliding_window_view(data, self.depth)[candidates[0]].ravel()
            candidates[0] = np.arange(0, len(data), self.depth)
            counts = _flatten_column(batch, "counts")
            block_ids = np.repeat(
                batch["block"].to_numpy(), batch["counts"].value_lengths()
            )
            incoming = [
                tx.concat_ranges(
                    len(data) + tx.counts_to_bounds(counts + self.depth - 1)[:-1],
                    counts,
                ),
                np.repeat(_flatten_column(batch, "doc_ids"), counts),
                np.repeat(block_ids, counts),
                tx.concat_ranges(_flatten_column(batch, "starts"), counts),
            ]
            data = np.concatenate([data, _unpack(batch)])
            candidates = np.hstack([candidates, incoming])
            duplicates = np.sort(
                _find_duplicate_suffixes(
                    data, candidates[0], candidates[1], self.depth
                )[0]
            )
            (block_ids, positions), candidates = candidates[2:, duplicates], np.delete(
                candidates, duplicates, axis=1
            )
            runs = _consecutive_run_bounds(positions, block_ids)
            bounds = tx.run_bounds(block_ids[runs[:-1]])
            yield _build_record_batch(
                _DUPLICATE_SCHEMA,
                block=block_ids[runs[bounds[:-1]]],
                starts=tx.as_lists(positions[runs[:-1]], bounds),
                counts=tx.as_lists(np.diff(runs), bounds),
            )

    def list_ranges(self, row: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Convert a block's duplicate positions to byte ranges in the source texts."""
        offsets = tx.counts_to_bounds(_flatten_column(row, "lengths"))
        is_duplicate = np.zeros(offsets[-1], bool)
        is_duplicate[
            tx.concat_ranges(
                _flatten_column(duplicates, "starts"),
                _flatten_column(duplicates, "counts"),
            )
        ] = True
        is_duplicate[_flatten_column(duplicates, "twins")] = is_duplicate[
            _flatten_column(duplicates, "leaders")
        ]
        positions = np.flatnonzero(is_duplicate)
        chunk_ids = np.searchsorted(offsets, positions, "right") - 1
        runs = _consecutive_run_bounds(positions, chunk_ids)
        run_chunk_ids = chunk_ids[runs[:-1]]
        starts = (
            positions[runs[:-1]]
            - offsets[run_chunk_ids]
            + _flatten_column(row, "origins")[run_chunk_ids]
        )
        key_columns = [
            _flatten_column(row, name)[run_chunk_ids]
            for name in ("doc_ids", "text_keys")
        ]
        return pa.table(
            [*key_columns, starts, starts + np.diff(runs) + self.depth - 1],
            schema=_RANGE_SCHEMA,
        )


def _find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of cross-document duplicates, same-document repeats and each repeat's representative."""
    indices, bounds = suffixes.group_equal_suffixes(data, starts, depth)
    group_ids = tx.group_indices(bounds)
    doc_ids = doc_ids[indices]
    is_later = doc_ids > np.minimum.reduceat(doc_ids, bounds[:-1])[group_ids]
    earliest = indices[~is_later]
    bounds = tx.run_bounds(group_ids[~is_later])
    representatives = np.repeat(earliest[bounds[:-1]], np.diff(bounds))
    return (
        indices[is_later],
        earliest[earliest != representatives],
        representatives[earliest != representatives],
    )


def _consecutive_run_bounds(positions: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    return tx.run_bounds(positions - np.arange(len(positions)), *keys)


def _flatten_column(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    nulls = [None] * len(columns["block"])
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}, schema
    )


def _compress(data: bytes) -> bytes:
    """Compress with zstd, returning the input unchanged if it is small or does not shrink."""
    if len(data) < MIN_COMPRESSION_BYTES:
        return data
    return min(data, pa.compress(data, "zstd", asbytes=True), key=len)


def _unpack(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    parts = (
        (
            packed
            if len(packed) == size
            else pa.decompress(packed, size, "zstd", asbytes=True)
        )
        for packed, size in zip(
            tx.as_objects(rows["packed"]), tx.as_objects(rows["size"])
        )
    )
    return np.frombuffer(b"".join(parts), np.uint8)
