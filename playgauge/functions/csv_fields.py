"""Strict parsing and formatting of CSV lines (RFC 4180) and their values.

Spark's CSV reader silently repairs malformed quotes, misses wrong field counts once columns are
pruned, and matches headers across files by position. Shards need strict handling of all three,
so their lines are read as text and parsed with these expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Tokens that represent null in the input files.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")
# NULL_TOKENS plus the tokens written by spreadsheets, C libraries and data frame tools.
ALL_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Zero or more valid fields followed by an unterminated quoted field.
UNTERMINATED_RECORD_PATTERN = rf'(?:{_FIELD},)*+"[^"]*+(?:""[^"]*+)*+'
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


class Dialect(NamedTuple):
    """CSV format options for the input files. By default, each line is one record."""

    quoted_line_breaks: bool = False
    null_tokens: Sequence[str] = NULL_TOKENS


def format_record(values: Sequence[Column]) -> Column:
    """Format a CSV record, writing null as an empty field and an empty string as ``""``."""

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        # An unquoted byte order mark would be stripped at the start of a file.
        return when(text.rlike(r'[",\r\n\uFEFF]') | (text == ""), quoted).otherwise(
            text
        )

    string_values = array(*(value.cast("string") for value in values))
    return array_join(transform(string_values, format_field), ",", "")


def has_unclosed_quote(text: Column) -> Column:
    """Return whether a partial record ends inside a quoted field."""
    return text.rlike(rf"\A{UNTERMINATED_RECORD_PATTERN}\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def header_names(line: Column) -> Column:
    """Parse a header line into field names; null if the quoting is malformed."""
    return transform(split_fields(line), unquote)


def field_value(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the unquoted field value, or null if it is a quoted or unquoted null token."""
    null_variants = [*null_tokens, *(f'"{token}"' for token in null_tokens)]
    return when(~field.isin(null_variants), unquote(field))


def parse_flag(text: Column) -> Column:
    """Parse ``true``/``false`` (case-insensitive) or numeric 1/0 as a boolean; otherwise null."""
    number = text.try_cast("double")
    return (
        when(text.rlike(r"(?i)\Atrue\z"), True)
        .when(text.rlike(r"(?i)\Afalse\z"), False)
        .when(text.rlike(_NUMBER), when(number == 1, True).when(number == 0, False))
    )


def classify_malformed_line(field_count: Column, expected_count: Column) -> Column:
    """Return ``invalid``, ``too_long`` or ``too_short`` for a malformed line, otherwise null."""
    return (
        when(field_count.isNull(), "invalid")
        .when(field_count > expected_count, "too_long")
        .when(field_count < expected_count, "too_short")
    )
