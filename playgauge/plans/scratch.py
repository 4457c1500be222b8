"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss and gives the planner accurate size
statistics, so broadcast decisions are based on the actual size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from playgauge.files import FileSystem, escape_glob

_result_scratch: ContextVar[ScratchDir | None] = ContextVar(
    "result_scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Return a unique path under ``within``, which defaults to the checkpoint directory."""
    return f"{within or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to Parquet and read them back.

    The files are retained because the result reads them lazily. See ``passing_results`` for cleanup.
    """
    if scratch := _result_scratch.get():
        return scratch.save(rows)
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit. Results must be consumed in the block."""
    with ScratchDir(spark, "results") as scratch:
        token = _result_scratch.set(scratch)
        try:
            yield
        finally:
            _result_scratch.reset(token)


class ScratchDir:
    """A temporary directory, created on entering a ``with`` block and deleted on exit."""

    def __init__(
        self, spark: SparkSession, prefix: str, within: str | None = None
    ) -> None:
        self._folder = new_scratch_path(spark, prefix, within)
        self._files = FileSystem(spark, self._folder)

    def __enter__(self) -> ScratchDir:
        self._files.make_folder(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def new_empty_folder(self) -> str:
        """Create an empty subdirectory and return its path."""
        path = self.new_path()
        self._files.make_folder(path)
        return path

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows and return a DataFrame that reads the stored copy."""
        return _materialize_to_parquet(rows, self.new_path())


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="playgauge-")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
