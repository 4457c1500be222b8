"""Hadoop file system helpers for operations that the DataFrame API does not cover."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
# Characters Spark percent-encodes in partition directory names, and its empty-value placeholder.
_PARTITION_CHARACTERS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def partition_dir_name(column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition column value."""
    escaped = _PARTITION_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or _EMPTY_PARTITION}"


class FileSystem:
    """Wrapper around the Hadoop file system that contains a given directory."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._system = self._path(directory).getFileSystem(self._configuration)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entry names, sorted; empty if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J round trip per entry.
        statuses = self._system.listStatus(self._path(directory))
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        basenames = (path.rpartition("/")[2] for path in joined.split("\0"))
        return sorted(
            name for name in basenames if name and not name.startswith(("_", "."))
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing target, atomically where supported."""
        src, dst = (
            self._system.makeQualified(self._path(path)) for path in (source, target)
        )
        self._system.mkdirs(dst.getParent())
        if not self._system.exists(dst):
            self.move(source, target)
            return
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._class("org.apache.hadoop.fs.FileContext")
        context.getFileContext(self._system.getUri(), self._configuration).rename(
            src, dst, options
        )

    def can_concatenate(self, directory: str) -> bool:
        """Return whether files in the directory can be concatenated natively, as on HDFS."""
        return self._system.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate non-empty files into a new file in the same directory.

        This may delete the source files, so callers must only pass files they created.
        """
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.touch(target)
        self._system.concat(self._path(target), sources)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created."""
        self._system.delete(self._path(directory), True)

    def first_line(self, path: str) -> str | None:
        """Return the first non-empty line of a text file without reading the rest."""
        with closing(self.lines(path)) as lines:
            return next(filter(None, lines), None)

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a text file. The caller must close the generator."""
        hadoop_path = self._path(path)
        stream = self._system.open(hadoop_path)
        if codec := self._codecs.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        stream_reader = self._class("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._class("java.io.BufferedReader")(stream_reader)) as reader:
            yield (reader.readLine() or "").removeprefix(BYTE_ORDER_MARK)
            yield from iter(reader.readLine, None)

    @cached_property
    def _codecs(self) -> JavaObject:
        factory = self._class("org.apache.hadoop.io.compress.CompressionCodecFactory")
        return factory(self._configuration)

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)
