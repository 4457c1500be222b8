"""Tests for the CSV parsing column expressions. The malformed lines are synthetic."""

import csv
from itertools import product

from pyspark.sql.functions import array_size, col

from playgauge.functions.csv_fields import (
    NULL_TOKENS,
    field_value,
    header_names,
    parse_flag,
    split_fields,
)
from playgauge.plans.joins import create_local_table


def evaluate_expression(spark, expression, texts):
    df = create_local_table(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression(col("text"))).collect())


def parse_strict_csv_line(line):
    """Parse with ``csv.reader``, returning None if no valid quoting of the fields reproduces the line."""
    fields = next(csv.reader([line]))
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_splitting_matches_strict_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    assert evaluate_expression(spark, header_names, lines) == {
        line: parse_strict_csv_line(line) for line in lines
    }


def test_very_long_lines_do_not_overflow_the_stack(spark):
    many_fields = ",".join(['"a"'] * 50_000)
    many_escapes = '"' + 'x""' * 50_000 + '"'
    lines = [many_fields, many_escapes, many_escapes + "!"]
    field_counts = evaluate_expression(
        spark, lambda line: array_size(split_fields(line)), lines
    )
    assert list(field_counts.values()) == [50_000, 1, None]


def test_only_exact_null_tokens_parse_as_null(spark):
    null_inputs = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    non_null_cases = {
        " NA": " NA",
        "na": "na",
        "007": "007",
        '"""NA"""': '"NA"',
        '" "': " ",
    }
    assert (
        evaluate_expression(spark, field_value, [*null_inputs, *non_null_cases])
        == dict.fromkeys(null_inputs) | non_null_cases
    )


def test_parse_flag_returns_boolean_or_null(spark):
    expected = (
        dict.fromkeys(
            ["true", "TRUE", "tRuE", "1", "1.0", "01", "+1", "1.", "1e0", ".1e1"], True
        )
        | dict.fromkeys(["false", "False", "0", "0.0", "-0"], False)
        | dict.fromkeys(
            ["yes", "t", "2", "-1", " 1", "true ", "1d", "0x1", "１", "", None]
        )
    )
    assert evaluate_expression(spark, parse_flag, expected) == expected
