"""Encode arbitrary string partition values as safe directory names.

Spark writes both null and '' to the same partition, file systems support different characters, and
names are limited to 255 bytes. Unsafe values are therefore URL-encoded and prefixed with `~`, and
values that would be too long are replaced by `~~` followed by their digest.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    substr,
    url_decode,
    url_encode,
    when,
)

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
SAFE_VALUE_PATTERN = r"\A[A-Za-z0-9_.-]+\z"
ESCAPE, DIGEST = "~", "~~"
MAX_NAME_BYTES = 255
# URL encoding expands a byte to three characters (%XX), and Spark then escapes the % as three more (%25XX).
MAX_ESCAPE_EXPANSION = 5


def encode_partition_value(name: str) -> Column:
    """Encode the column's value for use in a partition directory name, preserving nulls."""
    digest = concat(lit(DIGEST), sha2(name, 256))
    return when(is_too_long(name), digest).otherwise(_escape_value(col(name)))


def is_too_long(name: str) -> Column:
    """Check whether the column's escaped value would exceed the directory name length limit."""
    max_length = MAX_NAME_BYTES - len(f"{name}=")
    escaped = _escape_value(col(name))
    length_on_disk = length(escaped) + 2 * regexp_count(escaped, lit("[%*]"))
    return (octet_length(name) * MAX_ESCAPE_EXPANSION >= max_length) & (
        length_on_disk > max_length
    )


def is_digest(name: str) -> Column:
    """Check whether an encoded partition value is a digest, which cannot be decoded."""
    return col(name).startswith(DIGEST).eqNullSafe(True)


def decode_partition_value(name: str) -> Column:
    """Decode a column of escaped partition values."""
    decoded = url_decode(substr(name, lit(len(ESCAPE) + 1)))
    return when(col(name).startswith(ESCAPE), decoded).otherwise(col(name))


def _escape_value(value: Column) -> Column:
    is_safe = value.rlike(SAFE_VALUE_PATTERN) & (value != NULL_PARTITION_VALUE)
    return when(is_safe, value).otherwise(concat(lit(ESCAPE), url_encode(value)))
