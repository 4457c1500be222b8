"""Reducing each user's records with a single shuffle, however many steps the reduction has.

In a large table nearly every record is a user and app of its own. Combining such records before a
shuffle saves little and overflows the tasks' memory, and each further step shuffles them again. It
is far cheaper to bring a user's records together once. Only an id with too many records for that,
such as a placeholder, is still combined step by step and spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from playgauge.session import get_shuffle_partitions

# For a table of fewer stored bytes, looking for crowded ids costs more than gathering saves.
MIN_REPARTITION_BYTES = 8 << 20
ROWS_PER_TASK = 400_000
HOT_KEY_MIN_ROWS = 50_000
# An id with ``CROWDED_ROWS`` is expected this often in the sample, so no larger one is missed.
_HOT_KEY_SAMPLE_HITS = 50


def reduce_by_user(
    records: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The same as ``reduce(records)``, for a ``reduce`` that never mixes rows of two ``tdid``.

    A sample decides how many tasks there are and which way an id takes. It has no bearing on the
    result, since every record takes exactly one way and both apply ``reduce``.
    """
    if records.isStreaming or _estimate_size_bytes(records) < MIN_REPARTITION_BYTES:
        return reduce(records)
    crowded_ids, other_rows = _detect_hot_keys(records)
    tasks = max(
        get_shuffle_partitions(records.sparkSession), other_rows // ROWS_PER_TASK + 1
    )
    crowded = col("tdid").isNull() | col("tdid").isin(crowded_ids)
    gathered = records.filter(~crowded).repartition(tasks, "tdid")
    return reduce(gathered).unionByName(reduce(records.filter(crowded)))


def _estimate_size_bytes(records: DataFrame) -> int:
    """The planner's estimate, which takes no job."""
    return int(str(records._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _detect_hot_keys(records: DataFrame) -> tuple[list[str], int]:
    """The ids with about ``CROWDED_ROWS`` or more, and about how many rows the others have."""
    fraction = min(_HOT_KEY_SAMPLE_HITS / HOT_KEY_MIN_ROWS, 1.0)
    rows = col("count") / fraction
    crowded_ids, other_rows = (
        records.select("tdid")
        .sample(fraction, seed=0)
        .groupBy("tdid")
        .count()
        .agg(
            collect_list(when(rows >= HOT_KEY_MIN_ROWS, col("tdid"))),
            F.sum(when(rows < HOT_KEY_MIN_ROWS, rows)),
        )
        .first()
    )
    return crowded_ids, int(other_rows or 0)
