"""Avro binary encoding with built-in Spark expressions, so publishing runs entirely in the JVM.

The expression for a record has about a thousand nodes. It is generated as a SQL string because
building it from `Column` objects would require a JVM call for each node.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from chatmere.avro.schema import AvroType, Field, IncompatibleSchemaError


def conform_to_schema(value: Column, data_type: DataType, schema: AvroType) -> Column:
    """Conform a value to the schema: reorder fields, fill missing ones with defaults and drop extras."""
    if data_type.simpleString() == schema.spark_type().simpleString():
        return value
    match data_type, schema.kind:
        case IntegerType(), "long":
            return value.cast("long")
        case ArrayType(), "array":
            return transform(
                value,
                lambda item: conform_to_schema(
                    item, data_type.elementType, schema.items
                ),
            )
        case StructType(), "record":
            field_cols = [
                (
                    conform_to_schema(
                        value[field.name], data_type[field.name].dataType, field.type
                    ).alias(field.name)
                    if field.name in data_type.names
                    else _default_value_column(field).alias(field.name)
                )
                for field in schema.fields
            ]
            return when(value.isNotNull(), struct(*field_cols))
    raise IncompatibleSchemaError(
        f"a value of type {data_type.simpleString()} is no Avro {schema.kind}"
    )


def missing_field(column: str, schema: AvroType) -> Column:
    """Return the dotted path of the first required field that is null, or null if there is none."""
    return expr(_missing_field_sql(f"`{column}`", schema, ""))


def encode(column: str, schema: AvroType) -> Column:
    """Encode a schema-conformant column as Avro binary. The result is null if any required value is null."""
    return expr(_encode_value_sql(f"`{column}`", schema))


def _missing_field_sql(value: str, schema: AvroType, path: str) -> str:
    nested_sql = "CAST(NULL AS STRING)"
    if schema.kind == "array":
        nested_sql = f"get(array_compact(transform({value}, x -> {_missing_field_sql('x', schema.items, path)})), 0)"
    elif schema.kind == "record":
        field_checks = [
            _missing_field_sql(
                f"{value}.`{field.name}`",
                field.type,
                f"{path}.{field.name}".lstrip("."),
            )
            for field in schema.fields
        ]
        nested_sql = f"coalesce({', '.join(field_checks)})"
    return f"if({value} IS NULL, {'NULL' if schema.optional else repr(path)}, {nested_sql})"


def _encode_value_sql(value: str, schema: AvroType) -> str:
    parts = ", ".join(_encode_parts_sql(value, schema))
    if not schema.optional:
        return f"concat({parts})"
    null_tag, value_tag = (
        ("X'02'", "X'00'") if schema.null_branch else ("X'00'", "X'02'")
    )
    return f"if({value} IS NULL, {null_tag}, concat({value_tag}, {parts}))"


def _encode_parts_sql(value: str, schema: AvroType) -> list[str]:
    match schema.kind:
        case "record":
            return [
                _encode_value_sql(f"{value}.`{field.name}`", field.type)
                for field in schema.fields
            ]
        case "array":
            count = _length(f"array_size({value})")
            item = _encode_value_sql("x", schema.items)
            block = f"aggregate({value}, {count}, (bytes, x) -> concat(bytes, {item}))"
            return [f"if(array_size({value}) = 0, X'', {block})", "X'00'"]
        case "string":
            return [_length(f"octet_length({value})"), f"binary({value})"]
        case "boolean":
            return [f"unhex(hex(bigint({value})))"]
        case "int" | "long":
            return [
                _encode_varint_sql(
                    f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
                )
            ]


def _length(count: str) -> str:
    return _encode_varint_sql(f"(2L * bigint({count}))")


def _encode_varint_sql(unsigned: str) -> str:
    """Build varint SQL: seven bits per byte, low bits first, continuation bit set on all but the last byte."""
    shifted_values = (
        f"transform(sequence(0, 63, 7), shift -> shiftrightunsigned({unsigned}, shift))"
    )
    byte = "unhex(hex(if(rest & -128L = 0L, rest, rest & 127L | 128L)))"
    multi_byte = f"aggregate(array_remove({shifted_values}, 0L), X'', (bytes, rest) -> concat(bytes, {byte}))"
    return f"if({unsigned} & -128L = 0L, unhex(hex({unsigned})), {multi_byte})"


def _default_value_column(field: Field) -> Column:
    return from_json(
        lit(json.dumps([field.default])), ArrayType(field.type.spark_type())
    )[0]
