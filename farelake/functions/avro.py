"""Decode Avro values into Spark structs on clusters without the optional Avro connector.

Decoding is vectorized over each Arrow batch: a few NumPy operations read a field for all
messages at once, which avoids per-row Python overhead.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from farelake.functions.avro_schema import AvroType, parse_record_type
from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)


def decode_avro(payload: Column, schema_json: str) -> Column:
    """Decode the record at the start of ``payload``; return null if it is truncated or invalid."""
    return decode_avro_versions(payload, lit(0), {0: schema_json}, schema_json)


def decode_avro_versions(
    payload: Column,
    version: Column,
    writer_schemas: Mapping[int, str],
    reader_schema: str,
) -> Column:
    """Decode each payload with its version's writer schema and cast it to ``reader_schema``.

    Fields missing from the writer schema are null, and an unknown version yields a null record.
    A writer schema is parsed only when a payload references its version.
    """
    reader_type = parse_record_type(reader_schema).column_type

    @arrow_udf(from_arrow_type(reader_type))
    def decode(payloads: pa.Array, versions: pa.Array) -> pa.Array:
        decoded = [pa.nulls(1, reader_type)]
        indices = np.zeros(len(payloads), np.int64)
        for version_id in writer_schemas.keys() & set(pc.unique(versions).to_pylist()):
            rows = np.flatnonzero(pc.equal(versions, version_id).fill_null(False))
            indices[rows] = sum(map(len, decoded)) + np.arange(len(rows))
            records = _BatchDecoder(payloads.take(rows)).read_all(
                parse_record_type(writer_schemas[version_id])
            )
            decoded.append(records.cast(reader_type))
        return pa.concat_arrays(decoded).take(indices)

    return decode(payload, version)


class _BatchDecoder:
    """Vectorized decoder with one cursor per message. Messages marked invalid read as zeros."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.valid = np.ones(len(payloads), bool)

    def read_all(self, avro_type: AvroType) -> pa.Array:
        """Decode one value per message, returning null for malformed messages."""
        rows = np.arange(len(self.valid))
        values = self._read(avro_type, rows)
        return values.take(pa.array(rows, mask=~self.valid))

    def _read(self, avro_type: AvroType, rows: np.ndarray) -> pa.Array:
        if avro_type.kind == "record":
            fields = [self._read(field_type, rows) for field_type in avro_type.parts]
            return pa.StructArray.from_arrays(fields, type=avro_type.column_type)
        if avro_type.kind in ("int", "long"):
            return pa.array(
                self._integers(rows, avro_type.column_type.bit_width),
                avro_type.column_type,
            )
        if avro_type.kind in ("float", "double"):
            width = avro_type.column_type.byte_width
            raw = self.data[self._advance(rows, width)[:, None] + np.arange(width)]
            return pa.array(raw.view(f"<f{width}").ravel())
        if avro_type.kind in ("bytes", "string"):
            return (
                self._bytes(rows) if avro_type.kind == "bytes" else self._strings(rows)
            )
        if avro_type.kind == "boolean":
            flags = self.data[self._advance(rows, 1)]
            self.valid[rows] &= flags <= 1
            return pa.array(flags == 1)
        if avro_type.kind == "enum":
            return pa.array(avro_type.parts).take(
                self._choices(rows, len(avro_type.parts))
            )
        if avro_type.kind == "union":
            return self._unions(avro_type, rows)
        return (
            self._arrays(avro_type, rows)
            if avro_type.kind == "array"
            else pa.nulls(len(rows))
        )

    def _advance(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        """Advance the cursors by ``num_bytes`` and return the start offsets of those bytes."""
        start = self.position[rows]
        is_readable = (
            self.valid[rows] & (num_bytes >= 0) & (num_bytes <= self.end[rows] - start)
        )
        self.valid[rows] = is_readable
        self.position[rows] += np.where(is_readable, num_bytes, 0)
        return np.where(is_readable, start, len(self.data) - 8)

    def _integers(self, rows: np.ndarray, bit_width: int = 64) -> np.ndarray:
        """Decode zigzag varints: seven bits per byte, least significant group first."""
        encoded = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, bit_width, 7):
            byte = self.data[self._advance(rows[pending], 1)].astype(np.uint64)
            encoded[pending] |= (byte & 0x7F) << shift
            if shift + 7 > bit_width:
                self.valid[rows[pending]] &= byte < 1 << (bit_width - shift)
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        signed = (encoded >> 1).view(np.int64) ^ -(encoded & 1).view(np.int64)
        return np.where(self.valid[rows], signed, 0)

    def _choices(self, rows: np.ndarray, num_choices: int) -> np.ndarray:
        indices = self._integers(rows)
        self.valid[rows] &= (indices >= 0) & (indices < num_choices)
        return np.where(self.valid[rows], indices, 0)

    def _bytes(self, rows: np.ndarray) -> pa.Array:
        lengths = self._integers(rows)
        starts = self.position[rows]
        self._advance(rows, lengths)
        # Split the buffer into alternating gap and value segments; values have the odd indices.
        offsets = np.append(0, np.column_stack([starts, self.position[rows]]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())

    def _strings(self, rows: np.ndarray) -> pa.Array:
        raw = self._bytes(rows)
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            is_utf8 = np.array(
                [b.decode(errors="ignore").encode() == b for b in raw.to_pylist()]
            )
            self.valid[rows] &= is_utf8
            return pc.if_else(is_utf8, raw, b"").cast(pa.string())

    def _unions(self, avro_type: AvroType, rows: np.ndarray) -> pa.Array:
        branch_indices = self._choices(rows, len(avro_type.parts))
        members, is_null = [], np.zeros(len(rows), bool)
        for branch_index, branch in enumerate(avro_type.parts):
            is_selected = branch_indices == branch_index
            if branch.kind == "null":
                is_null = is_selected
            else:
                indices = pa.array(np.cumsum(is_selected) - 1, mask=~is_selected)
                members.append(self._read(branch, rows[is_selected]).take(indices))
        if len(members) == 1:
            return members[0]
        return pa.StructArray.from_arrays(
            members, type=avro_type.column_type, mask=pa.array(is_null)
        )

    def _arrays(self, avro_type: AvroType, rows: np.ndarray) -> pa.Array:
        """Decode count-prefixed blocks up to the empty end block, one item per array per pass."""
        remaining = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        item_chunks, parent_chunks = [], []
        while not parent_chunks or len(pending):
            at_block_start = pending[remaining[pending] == 0]
            counts = self._integers(rows[at_block_start])
            self._integers(
                rows[at_block_start[counts < 0]]
            )  # Skip the block size after a negative count
            remaining[at_block_start] = np.abs(counts)
            self.valid[rows] &= (remaining >= 0) & (
                remaining <= self.end[rows] - self.position[rows]
            )
            pending = pending[self.valid[rows[pending]] & (remaining[pending] > 0)]
            item_chunks.append(self._read(avro_type.parts[0], rows[pending]))
            parent_chunks.append(pending)
            remaining[pending] -= 1
        parent_indices = np.concatenate(parent_chunks)
        offsets = np.append(
            0, np.cumsum(np.bincount(parent_indices, minlength=len(rows)))
        )
        values = pa.concat_arrays(item_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
