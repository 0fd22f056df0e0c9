"""Column expressions for IDs and message text."""

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Only space, tab, CR and LF delimit tokens; any other whitespace is part of a token.
TOKEN_PATTERN = r"[^ \t\r\n]+"
URL_PATTERN = r"(?<![^ \t\r\n])https?://[^ \t\r\n]*"
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def non_empty(*col_names: str) -> Column:
    """Return whether all given columns are non-null and non-empty. The result is never null."""
    return reduce(
        operator.and_, [col(name).isNotNull() & (col(name) != "") for name in col_names]
    )


def not_null(*col_names: str) -> Column:
    """Return whether all given columns are non-null. Empty strings are allowed."""
    return reduce(operator.and_, [col(name).isNotNull() for name in col_names])


def empty_as_null(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return when(col(col_name) != "", col(col_name))


def count_distinct_ids(col_name: str) -> Column:
    """Count the column's distinct values, excluding nulls and empty strings."""
    return count_distinct(empty_as_null(col_name))


def lower_login(col_name: str) -> Column:
    """Lowercase a login column, with a fast path for ASCII values.

    Spark's first call to `lower` builds Unicode case tables, which takes seconds in each JVM.
    Logins are almost always ASCII, so `lower` is only used for the non-ASCII ones.
    """
    ascii_lower = translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(col_name) == octet_length(col_name), ascii_lower).otherwise(
        lower(col_name)
    )


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words and emotes, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def extract_urls(text: Column | str) -> Column:
    """Extract tokens that start with http:// or https://, without normalizing them."""
    return regexp_extract_all(text, lit(URL_PATTERN), 0)


def extract_mentions(text: Column | str) -> Column:
    """Extract and lowercase the login following each '@', preserving duplicates."""
    return transform(
        regexp_extract_all(text, lit(MENTION_PATTERN), 1), lambda login: lower(login)
    )
