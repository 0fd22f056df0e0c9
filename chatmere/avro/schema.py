"""Avro schema model and parser for string, int, long, boolean, array, record and nullable types."""

import json
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRIMITIVES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
}


class UnsupportedSchemaError(ValueError):
    """Raised when a schema uses an Avro feature outside the subset used by the topics."""


class IncompatibleSchemaError(ValueError):
    """Raised when a schema is incompatible with the data it is applied to."""


@dataclass(frozen=True)
class Field:
    """A field of an Avro record."""

    name: str
    type: "AvroType"
    has_default: bool = False
    default: Any = None


@dataclass(frozen=True)
class AvroType:
    """An Avro primitive, array or record type. For nullable unions, `null_branch` is the index of null."""

    kind: str
    null_branch: int | None = None
    items: "AvroType | None" = None
    name: str | None = None
    fields: tuple[Field, ...] = ()

    @property
    def optional(self) -> bool:
        """Whether the type is nullable."""
        return self.null_branch is not None

    def field_type(self, name: str) -> "AvroType | None":
        """Return the type of the named field, or None if the record has no such field."""
        return next((field.type for field in self.fields if field.name == name), None)

    def only(self, names: list[str]) -> "AvroType":
        """Project the record schema onto the named fields, in the given order."""
        by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(by_name[name] for name in names))

    def spark_type(self) -> DataType:
        """Return the Spark type of decoded values."""
        if self.kind == "array":
            return ArrayType(self.items.spark_type())
        if self.kind == "record":
            return StructType(
                [StructField(f.name, f.type.spark_type()) for f in self.fields]
            )
        return PRIMITIVES[self.kind]

    def can_read(self, writer: "AvroType") -> bool:
        """Return whether this type can read every `writer` value under Avro schema resolution rules."""
        if writer.optional and not self.optional:
            return False
        if self.kind != writer.kind:
            return (writer.kind, self.kind) == ("int", "long")
        if self.kind == "array":
            return self.items.can_read(writer.items)
        return self.name == writer.name and all(
            (
                field.type.can_read(writer_type)
                if (writer_type := writer.field_type(field.name))
                else field.has_default
            )
            for field in self.fields
        )


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON, rejecting types that the decoder does not support."""
    return _parse_node(json.loads(schema_json), {})


def _parse_node(node: Any, named_types: dict[str, AvroType]) -> AvroType:
    match node:
        case str() if node in PRIMITIVES:
            return AvroType(node)
        case str() if _short_name(node) in named_types:
            return named_types[_short_name(node)]
        case ["null", value] | [value, "null"]:
            return replace(
                _parse_node(value, named_types), null_branch=node.index("null")
            )
        case {"type": "array", "items": items}:
            return AvroType("array", items=_parse_node(items, named_types))
        case {
            "type": "record",
            "name": name,
            "fields": field_defs,
        } if _has_valid_field_names(field_defs):
            fields = tuple(
                Field(
                    f["name"],
                    _parse_node(f["type"], named_types),
                    "default" in f,
                    f.get("default"),
                )
                for f in field_defs
            )
            record = AvroType("record", name=_short_name(name), fields=fields)
            named_types[record.name] = record
            return record
        case {"type": str() as kind}:
            return _parse_node(kind, named_types)
    raise UnsupportedSchemaError(f"unsupported Avro type: {json.dumps(node)}")


def _has_valid_field_names(field_defs: list[dict]) -> bool:
    return bool(field_defs) and all(
        field["name"].isidentifier() for field in field_defs
    )


def _short_name(name: str) -> str:
    return name.rpartition(".")[2]
