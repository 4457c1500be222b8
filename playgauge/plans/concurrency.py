"""Helpers for running independent Spark actions or storage requests concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")

_STORAGE_THREADS = 8


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's context, job group and tags, so cancelling the group or a tag also
    cancels their jobs.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


def map_in_threads(func: Callable[[S], T], items: Iterable[S]) -> list[T]:
    """Apply ``func`` to each item in a thread pool. Intended for small I/O-bound storage calls."""
    with ThreadPoolExecutor(_STORAGE_THREADS) as pool:
        return list(pool.map(func, items))
