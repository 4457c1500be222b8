"""Month indexing for a usage table, and bitmap aggregation of sets of months."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_get,
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    struct,
    when,
    zip_with,
)


@dataclass(frozen=True)
class MonthIndex:
    """A table's distinct ``date`` labels in lexicographic order. A month is an index into them."""

    labels: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> MonthIndex:
        labels = (row.date for row in df.select("date").distinct().collect())
        return cls(tuple(sorted(labels, key=lambda label: (label is not None, label))))

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def last(self) -> int:
        return len(self) - 1

    def contains(self) -> Column:
        """Return a predicate for rows in these months. Enables partition pruning on ``date``."""
        return col("date").isin(*self.labels)

    def position(self) -> Column:
        """Return the zero-based month index of a row's ``date``."""
        return (array_position(self._label_array(), col("date")) - 1).cast("int")

    def label(self, month: Column | str) -> Column:
        """Return the ``date`` label for a month index, or null if it is out of range."""
        return get(self._label_array(), month)

    def all(self) -> Column:
        """Return an array of all month indices."""
        return lit(list(range(len(self)))).cast("array<int>")

    def set_of(self, condition: Column | None = None) -> Column:
        """Aggregate ``month`` into a sorted distinct array, optionally filtered by ``condition``.

        The aggregation buffer is a bitmap with one bit per month, so partial aggregation before
        the shuffle is as cheap as for a sum.
        """
        month = col("month") if condition is None else when(condition, col("month"))
        bit_mask = call_function("shiftleft", lit(1).cast("long"), month % 64)
        bitmap = array(
            *(
                bit_or(when(shiftright(month, 6) == word_index, bit_mask))
                for word_index in range(len(self) // 64 + 1)
            )
        )
        return F.filter(
            self.all(), lambda m: bit_get(bitmap[shiftright(m, 6)], m % 64) == 1
        )

    def _label_array(self) -> Column:
        return lit(list(self.labels)).cast("array<string>")


def consecutive_runs(months_col: str) -> Column:
    """Return the maximal consecutive runs in a sorted month array as ``(first, last)`` structs."""
    run_starts = F.filter(
        months_col, lambda month: ~array_contains(months_col, month - 1)
    )
    run_ends = F.filter(
        months_col, lambda month: ~array_contains(months_col, month + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("first"), end.alias("last")),
    )
