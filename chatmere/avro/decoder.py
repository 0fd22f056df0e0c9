"""Vectorized decoding of an Arrow batch of Avro payloads inside a Spark task.

Each field is decoded for the whole batch at once using numpy and Arrow kernels, so no Python code
runs per record. A malformed record is marked invalid and all its subsequent reads return zero,
which terminates arrays and strings, so the rest of the batch needs no special handling.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from chatmere.avro.schema import AvroType

# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
VALID_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def decode_batch(
    schema_ids: pa.Array,
    payloads: pa.Array,
    writers: dict[int, AvroType],
    reader: AvroType,
) -> pa.Array:
    """Decode each payload as a `reader` record, or null if it is not exactly one writer schema record."""
    chunks = [pa.array([], to_arrow_type(reader.spark_type()))]
    take_indices = np.full(len(payloads), -1)
    for schema_id in schema_ids.drop_null().unique().to_pylist():
        rows = pc.indices_nonzero(pc.equal(schema_ids, schema_id)).to_numpy()
        cursor = _Cursor(payloads.take(rows))
        records = cursor.read(writers[schema_id], reader, np.arange(len(rows)))
        valid_indices = np.flatnonzero(cursor.intact & (cursor.position == cursor.end))
        take_indices[rows[valid_indices]] = sum(map(len, chunks)) + valid_indices
        chunks.append(records)
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


class _Cursor:
    """Tracks the read position in each payload. `rows` arguments are payload indices in ascending order."""

    def __init__(self, payloads: pa.Array):
        _, offsets_buffer, self.buffer = payloads.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(payloads) + 1)
        self.data = np.frombuffer(self.buffer if offsets[-1] else b"\0", np.uint8)
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(payloads), bool)

    def read(
        self, writer: AvroType, reader: AvroType | None, rows: np.ndarray
    ) -> pa.Array | None:
        """Read one `writer` value per row as the `reader` type, or only validate it if `reader` is None."""
        if not writer.optional:
            return self._read_present(writer, reader, rows)
        not_null = self._ranged(rows, 0, 1) != writer.null_branch
        values = self._read_present(writer, reader, rows[not_null])
        if reader is None or not_null.all():
            return values
        return values.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))

    def _read_present(self, writer, reader, rows):
        match writer.kind:
            case "record":
                return self._record(writer, reader, rows)
            case "array":
                return self._array(writer, reader, rows)
            case "string":
                return self._string(rows)
            case "boolean":
                flags = self._byte(rows)
                self._reject(rows[flags > 1])
                return pa.array(flags == 1)
            case "int":
                numbers = self._ranged(rows, -(2**31), 2**31 - 1)
                return reader and pa.array(numbers, to_arrow_type(reader.spark_type()))
            case "long":
                return pa.array(self._long(rows))

    def _record(self, writer, reader, rows):
        values = {
            field.name: self.read(
                field.type, reader and reader.field_type(field.name), rows
            )
            for field in writer.fields
        }
        if reader is None:
            return None
        arrow_type = to_arrow_type(reader.spark_type())
        columns = [
            (
                values[field.name]
                if field.name in values
                else pa.repeat(
                    pa.scalar(field.default, arrow_type.field(field.name).type),
                    len(rows),
                )
            )
            for field in reader.fields
        ]
        return pa.Array.from_buffers(arrow_type, len(rows), [None], children=columns)

    def _array(self, writer, reader, rows):
        """Read the first item of every array, then the second item where present, and so on."""
        parent_chunks, item_chunks = [], []
        active = np.arange(len(rows))
        remaining_in_block = np.zeros(len(rows), np.int64)
        while not parent_chunks or len(active):
            at_block_start = active[remaining_in_block[active] == 0]
            remaining_in_block[at_block_start] = self._block_count(rows[at_block_start])
            active = active[
                (remaining_in_block[active] > 0) & self.intact[rows[active]]
            ]
            parent_chunks.append(active)
            item_chunks.append(
                self.read(writer.items, reader and reader.items, rows[active])
            )
            remaining_in_block[active] -= 1
        if reader is None:
            return None
        parent_indices = np.concatenate(parent_chunks)
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(parent_indices, minlength=len(rows)))]
        )
        ordered_items = pa.concat_arrays(item_chunks).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(offsets, ordered_items)

    def _block_count(self, rows):
        """Read block item counts. A negative count is followed by a byte size, needed only for skipping."""
        remaining_bytes = self._room(rows)
        counts = self._ranged(rows, -remaining_bytes, remaining_bytes)
        self._length(rows[counts < 0])
        return np.abs(counts)

    def _string(self, rows):
        if len(rows) == 0:
            return pa.array([], pa.string())
        lengths = self._length(rows)
        starts = self.position[rows]
        self.position[rows] = starts + lengths
        # Slices alternate between strings and the gaps between them, so take every second slice.
        offsets = pa.py_buffer(np.column_stack([starts, starts + lengths]).ravel())
        slices = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(rows) - 1, [None, offsets, self.buffer]
        )
        raw = slices.take(np.arange(0, len(slices), 2))
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            valid = pc.match_substring_regex(raw, VALID_UTF8)
            self._reject(rows[~valid.to_numpy(zero_copy_only=False)])
            return pc.if_else(valid, raw, pa.scalar(b"", raw.type)).cast(pa.string())

    def _length(self, rows):
        lengths = self._long(rows)
        return self._checked(rows, lengths, 0, self._room(rows))

    def _ranged(self, rows, lowest, highest):
        return self._checked(rows, self._long(rows), lowest, highest)

    def _checked(self, rows, numbers, lowest, highest):
        out_of_range = (numbers < lowest) | (numbers > highest)
        self._reject(rows[out_of_range])
        numbers[out_of_range] = 0
        return numbers

    def _long(self, rows):
        """Read a zigzag varint of up to ten bytes per row. The tenth byte can hold only one bit."""
        byte = self._byte(rows)
        zigzag = (byte & 0x7F).astype(np.uint64)
        active = np.flatnonzero(byte > 0x7F)
        for shift in range(7, 64, 7):
            if len(active) == 0:
                break
            byte = self._byte(rows[active])
            if shift == 63:
                self._reject(rows[active[byte > 1]])
            zigzag[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            active = active[byte > 0x7F]
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _byte(self, rows):
        position = self.position[rows]
        in_bounds = position < self.end[rows]
        self.intact[rows[~in_bounds]] = False
        self.position[rows] = position + in_bounds
        return self.data.take(position, mode="clip") * in_bounds

    def _room(self, rows):
        return self.end[rows] - self.position[rows]

    def _reject(self, rows):
        self.intact[rows] = False
        self.position[rows] = self.end[rows]
