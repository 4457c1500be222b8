"""Locate the manifest's shards in the input directory and validate the first line of each.

Only the named shards are listed and only one line of each is read, so a month can be rejected
before its data is scanned. A shard named ``N`` is either the file ``N``, plain or compressed, or a
directory ``N`` or ``path=N`` whose part files are read in file name order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_position, array_size, col, lit, transform, when

from playgauge.files import FileSystem, escape_glob, partition_dir_name
from playgauge.functions.csv_fields import Dialect, header_names
from playgauge.plans.concurrency import map_in_threads
from playgauge.plans.joins import create_local_table
from playgauge.schema import FIELD_NAMES
from playgauge.sources.first_lines import first_lines, first_records
from playgauge.sources.manifest import ManifestEntry

REJECTED_STATUSES = ("absent", "hidden_name", "unreadable", "wrong_width")
# Spark's readers skip files whose names begin with these characters.
_HIDDEN_FILE_PREFIXES = ("_", ".")


class Shard(NamedTuple):
    """A manifest entry resolved to its files in storage.

    ``files`` are its URIs in read order. ``head`` is the file containing the first line, and
    ``width`` is that line's field count. ``positions`` holds the column index of each of
    ``FIELD_NAMES``, or -1 if the field is missing.
    """

    entry: ManifestEntry
    files: Sequence[str]
    head: str | None
    status: str
    width: int | None
    positions: Sequence[int] | None

    @property
    def refused(self) -> bool:
        return self.status in REJECTED_STATUSES


def shard_status(first_line: Column, has_header: Column) -> Column:
    """Classify a shard by its first line. Only ``REJECTED_STATUSES`` prevent loading."""
    column_names = header_names(first_line)
    is_standard_header = column_names == lit(list(FIELD_NAMES))
    return (
        when(first_line.isNull(), "absent")
        .when(column_names.isNull(), "unreadable")
        .when(
            ~has_header & (array_size(column_names) != len(FIELD_NAMES)), "wrong_width"
        )
        .when(~has_header & is_standard_header, "header_as_data")
        .when(has_header & ~is_standard_header, "header_drift")
        .otherwise("ok")
    )


def inspect_shards(
    spark: SparkSession,
    input_dir: str,
    entries: Sequence[ManifestEntry],
    dialect: Dialect = Dialect(),
) -> list[Shard]:
    """Locate and validate the shard for each manifest entry.

    A shard that exists but that Spark skips because of its name gets the status ``hidden_name``.
    """
    fs = FileSystem(spark, input_dir)
    root = fs.absolute(input_dir)
    if not fs.exists(root):
        raise FileNotFoundError(f"the input folder {input_dir} does not exist")
    candidate_paths = {
        entry.path: get_shard_candidate_paths(entry.path) for entry in entries
    }

    def resolve_path(name: str) -> str | None:
        return next(
            (path for path in candidate_paths[name] if fs.exists(f"{root}/{path}")),
            None,
        )

    resolved_paths = dict(
        zip(candidate_paths, map_in_threads(resolve_path, candidate_paths))
    )
    files_by_path = _list_files(spark, root, set(resolved_paths.values()) - {None})
    shard_files = {
        name: files_by_path.get(path, []) for name, path in resolved_paths.items()
    }
    heads = _read_shard_first_lines(spark, shard_files, dialect)
    layouts = _infer_layouts(
        spark, [(heads[entry.path][1], entry.has_header) for entry in entries]
    )

    shards = []
    for entry, (status, field_count, positions) in zip(entries, layouts):
        name = entry.path
        if not shard_files[name] and (resolved_paths[name] or "").rpartition("/")[
            2
        ].startswith(_HIDDEN_FILE_PREFIXES):
            status = "hidden_name"
        shards.append(
            Shard(
                entry, shard_files[name], heads[name][0], status, field_count, positions
            )
        )
    return shards


def get_shard_candidate_paths(name: str) -> list[str]:
    """Return a shard's candidate paths relative to the input directory, in order of preference."""
    is_safe_path = {"", ".", ".."}.isdisjoint(name.split("/"))
    return [partition_dir_name("path", name), *([name] if is_safe_path else [])]


def get_file_candidate_paths(root: str, uri: str) -> list[str]:
    """Return the shard candidate paths that would match a file: its own path and its parent's."""
    path = unquote(uri).removeprefix(root).lstrip("/")
    return [path, path.rpartition("/")[0]]


def natural_order(name: str) -> str:
    """Return a natural sort key that puts ``part-99999`` before ``part-100000``."""

    def prefix_with_length(match: re.Match) -> str:
        digits = match[0].lstrip("0")
        return f"{len(digits):03}{digits}"

    return f"{re.sub('[0-9]+', prefix_with_length, name)} {name}"


def _list_files(
    spark: SparkSession, root: str, paths: set[str]
) -> dict[str, list[str]]:
    """Map each path to its file URIs: the file itself or, for a directory, its part files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([escape_glob(f"{root}/{path}") for path in paths])
    uris = {uri for (uri,) in files_df.select("_metadata.file_path").collect()}
    files_by_path = defaultdict(list)
    for uri in sorted(uris, key=natural_order):
        for path in get_file_candidate_paths(root, uri):
            files_by_path[path].append(uri)
    return files_by_path


def _read_shard_first_lines(
    spark: SparkSession, shard_files: Mapping[str, Sequence[str]], dialect: Dialect
) -> dict[str, tuple]:
    """Map each shard to its first non-blank file and that file's first line, or ``(None, None)``."""
    read_first = first_records if dialect.quoted_line_breaks else first_lines
    lines = read_first(spark, [parts[0] for parts in shard_files.values() if parts])
    with_blank_first_part = (
        parts for parts in shard_files.values() if parts and parts[0] not in lines
    )
    lines |= read_first(
        spark, [part for parts in with_blank_first_part for part in parts[1:]]
    )
    return {
        name: next(
            ((part, lines[part]) for part in parts if part in lines), (None, None)
        )
        for name, parts in shard_files.items()
    }


def _infer_layouts(
    spark: SparkSession, samples: Sequence[tuple[str | None, bool]]
) -> list[tuple]:
    """Return the status, field count and field positions for each ``(first_line, has_header)``."""
    first_line = col("first_line")
    has_header = col("has_header")

    def get_field_position(name: Column, index: Column) -> Column:
        return when(has_header, array_position("names", name) - 1).otherwise(index)

    positions = transform(lit(list(FIELD_NAMES)), get_field_position)
    return (
        create_local_table(spark, samples, "first_line string, has_header boolean")
        .withColumn("names", header_names(first_line))
        .select(shard_status(first_line, has_header), array_size("names"), positions)
        .collect()
    )
