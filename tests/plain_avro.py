"""A slow, record-at-a-time Avro reference implementation for verifying the production codec."""

import io
import json

import pyarrow.parquet as pq


def write_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    buffer = bytearray()
    while zigzag > 127:
        buffer.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes(buffer) + bytes([zigzag])


def write(schema, value) -> bytes:
    if isinstance(schema, list):
        branch = schema.index("null") if value is None else 1 - schema.index("null")
        return write_long(branch) + (
            b"" if value is None else write(schema[branch], value)
        )
    if schema == "string":
        return write_long(len(value.encode())) + value.encode()
    if schema in ("int", "long"):
        return write_long(value)
    if schema == "boolean":
        return bytes([value])
    if schema["type"] == "array":
        items = b"".join(write(schema["items"], item) for item in value)
        return (write_long(len(value)) + items if value else b"") + b"\0"
    return b"".join(
        write(f["type"], value.get(f["name"], f.get("default")))
        for f in schema["fields"]
    )


def require(condition: bool) -> None:
    if not condition:
        raise ValueError("broken record")


def read_bytes(stream: io.BytesIO, count: int) -> bytes:
    require(0 <= count <= len(stream.getbuffer()) - stream.tell())
    return stream.read(count)


def read_long(stream: io.BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = read_bytes(stream, 1)
        zigzag += byte % 128 << shift
        if byte < 128:
            break
    require(byte < 128 and zigzag < 2**64)
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def read(schema, stream: io.BytesIO):
    if schema == "null":
        return None
    if isinstance(schema, list):
        require((branch := read_long(stream)) in (0, 1))
        return read(schema[branch], stream)
    if schema == "string":
        return read_bytes(stream, read_long(stream)).decode()
    if schema in ("int", "long"):
        value = read_long(stream)
        require(schema == "long" or -(2**31) <= value < 2**31)
        return value
    if schema == "boolean":
        require((flag := read_bytes(stream, 1)[0]) < 2)
        return bool(flag)
    if schema["type"] == "array":
        items = []
        while count := read_long(stream):
            if count < 0:
                require(
                    0 <= read_long(stream) <= len(stream.getbuffer()) - stream.tell()
                )
            items += [read(schema["items"], stream) for _ in range(abs(count))]
        return items
    return {field["name"]: read(field["type"], stream) for field in schema["fields"]}


def decode_single_record(schema, body: bytes):
    """Decode `body` as one record. Return None if it is malformed or has trailing bytes."""
    stream = io.BytesIO(body)
    try:
        record = read(schema, stream)
    except ValueError:
        return None
    return None if stream.read() else record


def reshape(schema, value):
    """Project a decoded value onto the reader schema, filling missing fields with defaults."""
    if value is None or isinstance(schema, str):
        return value
    if isinstance(schema, list):
        return reshape(schema[1 - schema.index("null")], value)
    if schema["type"] == "array":
        return [reshape(schema["items"], item) for item in value]
    return {
        f["name"]: reshape(f["type"], value.get(f["name"], f.get("default")))
        for f in schema["fields"]
    }


class ReferenceRegistry:
    """Encodes and decodes Confluent wire-format values using the schemas in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        rows = pq.read_table(f"{data_dir}/schema_versions.parquet").to_pylist()
        self.by_id = {
            row["schema_id"]: row | {"schema": json.loads(row["schema_json"])}
            for row in rows
        }

    def entry(self, topic: str, version: int | None = None) -> dict:
        by_version = {
            e["schema_version"]: e
            for e in self.by_id.values()
            if e["subject"] == f"{topic}-value"
        }
        return by_version[version or max(by_version)]

    def frame(self, topic: str, record: dict, version: int | None = None) -> bytes:
        entry = self.entry(topic, version)
        return (
            b"\0"
            + entry["schema_id"].to_bytes(4, "big")
            + write(entry["schema"], record)
        )

    def unframe(self, topic: str, value: bytes | None) -> dict:
        result = dict.fromkeys(
            ["error", "schema_id", "writer_version", "written", "record"]
        )
        if value is None:
            return result | {"error": "no_value"}
        if len(value) < 5 or value[0] != 0:
            return result | {"error": "bad_header"}
        result["schema_id"] = int.from_bytes(value[1:5], "big")
        writer_entry = self.by_id.get(result["schema_id"])
        if writer_entry is None or writer_entry["subject"] != f"{topic}-value":
            return result | {"error": "unknown_schema"}
        decoded = decode_single_record(writer_entry["schema"], value[5:])
        if decoded is None:
            return result | {"error": "bad_body"}
        record = reshape(self.entry(topic)["schema"], decoded)
        return result | {
            "writer_version": writer_entry["schema_version"],
            "written": decoded,
            "record": record,
        }

    def log(self, topic: str | None = None) -> list[dict]:
        """Return the topic log records with their decode results, optionally filtered by topic."""
        rows = pq.read_table(f"{self.data_dir}/topic_log.parquet").to_pylist()
        return [
            row | self.unframe(row["topic"], row["record_value"])
            for row in rows
            if topic in (None, row["topic"])
        ]
