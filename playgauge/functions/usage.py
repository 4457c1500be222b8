"""Column expressions for interpreting the fields of a usage record."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col, shiftleft, when, xxhash64

# A category code denotes games if it contains this substring (case-sensitive).
GAME_CODE_MARKER = "T2"


def is_game(code_column: str = "type_code") -> Column:
    """Return whether a category code is a game category; null for a null code."""
    return col(code_column).contains(GAME_CODE_MARKER)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def any_active() -> Column:
    """Aggregate to true if any row in the group is active. Null flags count as inactive."""
    return bool_or(col("is_active").eqNullSafe(True))


def parse_usage_count() -> Column:
    """Parse the usage count as a long; null unless it consists of one to nine ASCII digits."""
    raw_count = col("frequecncy")
    return when(raw_count.rlike(r"\A[0-9]{1,9}\z"), raw_count.try_cast("long"))


def category_key() -> Column:
    """Hash ``type_code`` to a 64-bit surrogate key whose lowest bit flags game categories.

    Spark uses sort aggregation for strings but hash aggregation for numbers, which is about
    twice as fast. The collision probability for a thousand codes is below 1e-13.
    """
    return shiftleft(xxhash64("type_code"), 1).bitwiseOR(is_game().cast("long"))


def is_game_key(key_column: str = "category") -> Column:
    """Return whether a ``category_key`` represents a game category."""
    return col(key_column).bitwiseAND(1) == 1
