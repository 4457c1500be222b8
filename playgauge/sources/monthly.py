"""Read and write month-partitioned tables, overwriting only the partitions being written."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from playgauge.files import FileSystem, escape_glob, partition_dir_name

# RFC 4180 without whitespace trimming. Null is written as an empty field, an empty string as "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_monthly_csv(
    rows: DataFrame, path: str, sort_by: Sequence[str] = (), months: Sequence[str] = ()
) -> None:
    """Overwrite the month partitions in ``rows`` as CSV with headers.

    Any of ``months`` that receives no rows is truncated. Large months are written by multiple
    tasks. Read in file name order, each month's rows are sorted by ``sort_by``.
    """
    sorted_df = rows.orderBy("date", *sort_by) if sort_by else rows
    _overwrite_month_partitions(sorted_df, path, months, "csv", _CSV_DIALECT)


def export_monthly_files(
    rows: DataFrame, path: str, suffix: str, sort_by: Sequence[str]
) -> None:
    """Export each non-empty month to a single sorted ``<date><suffix>`` file in a new directory.

    The files keep their ``date`` column, so each is self-contained. A single task writes each
    month, so this is intended for catalog-sized results.
    """
    fs = FileSystem(rows.sparkSession, path)
    staging_dir = f"{path}/_{uuid.uuid4().hex}"
    if fs.exists(path):
        raise FileExistsError(f"{path} already exists")
    named_df = rows.withColumn("file", concat("date", lit(suffix)))
    sorted_df = named_df.repartition("file").sortWithinPartitions("file", *sort_by)
    sorted_df.write.save(
        staging_dir, "csv", partitionBy="file", maxRecordsPerFile=0, **_CSV_DIALECT
    )
    for partition in fs.names(staging_dir):
        (part_file,) = fs.names(f"{staging_dir}/{partition}")
        fs.move(
            f"{staging_dir}/{partition}/{part_file}",
            f"{path}/{partition.removeprefix('file=')}",
        )
    fs.remove(staging_dir)


def read_monthly_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``write_monthly_csv``. The round trip is lossless."""
    return restore_date_column(read_csv(spark, [escape_glob(path)], schema), schema)


def read_csv(spark: SparkSession, patterns: Sequence[str], schema: str) -> DataFrame:
    """Read CSV files with headers, mapping columns by position.

    Only unquoted empty fields are read as null.
    """
    # With Spark's default nullValue, quoted empty strings would also be read as null.
    options = {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(list(patterns))


def write_monthly_table(rows: DataFrame, path: str, months: Sequence[str] = ()) -> None:
    """Overwrite the month partitions in ``rows`` as Parquet, and truncate the other ``months``."""
    _overwrite_month_partitions(rows, path, months, "parquet", {})


def read_monthly_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``write_monthly_table``."""
    return restore_date_column(
        spark.read.schema(schema).parquet(escape_glob(path)), schema
    )


def restore_date_column(df: DataFrame, schema: str) -> DataFrame:
    """Restore the position and empty values of ``date`` after reading a partitioned table.

    Spark moves the partition column last and reads an empty partition value as null.
    """
    return df.fillna("", "date").select(*StructType.fromDDL(schema).names)


def _overwrite_month_partitions(
    rows: DataFrame,
    path: str,
    months: Sequence[str],
    file_format: str,
    options: Mapping[str, str],
) -> None:
    fs = FileSystem(rows.sparkSession, path)
    partition_dirs = [f"{path}/{partition_dir_name('date', month)}" for month in months]
    previous_listings = [fs.names(partition_dir) for partition_dir in partition_dirs]
    rows.write.save(
        path,
        file_format,
        "overwrite",
        "date",
        partitionOverwriteMode="dynamic",
        **options,
    )
    # Every write generates new file names, so a partition with unchanged names received no rows.
    for partition_dir, previous_files in zip(partition_dirs, previous_listings):
        if fs.names(partition_dir) == previous_files:
            rows.drop("date").limit(0).write.save(
                partition_dir, file_format, "overwrite", **options
            )
