"""Strict parsing of JSON strings that must contain exactly one object matching a schema.

`from_json` is too lenient in two ways: it coerces values such as 7 into string fields, and it ignores
trailing content after the first value. Both are detected in a single parse by first prefixing every
JSON string with a marker. A string field then has the marker only if it really was a JSON string,
and the payload cannot spoof the unmarked sentinel object appended directly after it.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from chatmere.operators.projection import with_column_evaluated_once
from chatmere.records import BOOLEAN, STRING, to_struct_type

STRING_MARKER = " "
JSON_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the input is one object matching the schema.

    Declared fields may be missing or null, arrays may not contain nulls, and extra fields are ignored.
    """
    wrapped_json = concat(
        lit('{"items":['), _add_string_markers(col(json_col)), lit(',{"end":true}]}')
    )
    wrapper_schema = to_struct_type(
        {
            "items": ArrayType(_mark_field_names(schema).add("end", BOOLEAN)),
            "corrupt": STRING,
        }
    )
    parsed_df = df.withColumn(
        "_json", from_json(wrapped_json, wrapper_schema, PARSER_OPTIONS)
    )

    payload, sentinel = (get("_json.items", index) for index in (0, 1))
    is_valid = (
        col("_json.corrupt").isNull()
        & sentinel["end"]
        & _is_strictly_typed(payload, schema)
    )
    return with_column_evaluated_once(
        parsed_df, output_col, when(is_valid, _strip_string_markers(payload, schema))
    ).drop("_json")


def _add_string_markers(json_text: Column) -> Column:
    """Prefix the content of every JSON string with the marker.

    Input without escapes needs no regex: a marker after a closing quote is just whitespace.
    """
    regex_marked = regexp_replace(json_text, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    return when(json_text.contains("\\"), regex_marked).otherwise(
        replace(json_text, lit('"'), lit(f'"{STRING_MARKER}'))
    )


def _mark_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return to_struct_type(
            {
                STRING_MARKER + field.name: _mark_field_names(field.dataType)
                for field in data_type
            }
        )
    return (
        ArrayType(_mark_field_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def _is_strictly_typed(value: Column, data_type: DataType) -> Column:
    """Check that the value is non-null and contains no coerced strings or null array elements."""
    if isinstance(data_type, StructType):
        fields = [
            (value[STRING_MARKER + field.name], field.dataType) for field in data_type
        ]
        checks = [
            field_value.isNull() | _is_strictly_typed(field_value, field_type)
            for field_value, field_type in fields
        ]
        return reduce(operator.and_, checks, value.isNotNull())
    if isinstance(data_type, ArrayType):
        return forall(
            value, lambda item: _is_strictly_typed(item, data_type.elementType)
        )
    return value.startswith(STRING_MARKER) if data_type == STRING else value.isNotNull()


def _strip_string_markers(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _strip_string_markers(value[STRING_MARKER + f.name], f.dataType).alias(
                f.name
            )
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _strip_string_markers(item, data_type.elementType)
        )
    return substr(value, lit(len(STRING_MARKER) + 1)) if data_type == STRING else value
