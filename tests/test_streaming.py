"""Tests for incremental processing and failure recovery in the streaming jobs."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from playgauge.operators.performance import game_performance
from playgauge.operators.profiles import user_demand_features
from playgauge.plans.joins import create_local_table
from playgauge.schema import USAGE_SCHEMA
from playgauge.sources.manifest import build_month_manifest
from playgauge.sources.tables import read_usage
from playgauge.streaming.catalog import LiveCatalog
from playgauge.streaming.ingest import ShardIngest
from tests.support import (
    HEADER,
    assert_matches_definition,
    assert_same_rows,
    make_record,
    shard_line,
    fail_before_commit,
    write_shards,
)


def run_with_failure_and_restart(job, stream_df, monkeypatch):
    """Fail after the second batch is written but before Spark checkpoints it, then restart."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    monkeypatch.setattr(job, "store", store_and_fail)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.start(stream_df).awaitTermination()
    monkeypatch.undo()
    job.start(stream_df).awaitTermination()


def process_batch(job, input_dir, rows):
    create_local_table(job.spark, rows, USAGE_SCHEMA).write.parquet(
        str(input_dir), "append"
    )
    job.start(
        job.spark.readStream.schema(USAGE_SCHEMA).parquet(str(input_dir))
    ).awaitTermination()
    return job.read()


@pytest.mark.parametrize(
    ("job_class", "read", "definition"),
    [
        (LiveCatalog, read_usage, "game_catalog"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch, job_class, read, definition
):
    df = read(spark, odd_data)
    input_dir = str(tmp_path / "feed")
    df.repartition(3).write.parquet(input_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    job = job_class(spark, str(tmp_path / "job"))
    run_with_failure_and_restart(job, stream, monkeypatch)
    assert_matches_definition(job.read(), definition, odd_data)


def test_uncommitted_batch_is_not_visible_until_replayed(spark, tmp_path):
    job = LiveCatalog(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "feed"
    with fail_before_commit(), pytest.raises(StreamingQueryException):
        process_batch(job, input_dir, [(1, *make_record("m", "u1", "first"))])
    assert job.read().isEmpty()
    catalog_df = process_batch(job, input_dir, [(2, *make_record("m", "u1", "second"))])
    assert_same_rows(catalog_df.select("pkgName"), [("first",), ("second",)])


def ingest(spark, tmp_path, shards, paths_with_header):
    """Write the shard files and run the job with a new manifest until all input is processed."""
    manifest = build_month_manifest(spark, "m", paths_with_header, [])
    job = ShardIngest(
        spark, str(tmp_path / "job"), write_shards(tmp_path / "in", shards), manifest
    )
    job.start(job.arrivals()).awaitTermination()
    return job


def test_ingests_out_of_order_part_files(spark, tmp_path):
    ingest(spark, tmp_path, {"s/part-1": ["u2", "u3,game"]}, ["s"])
    ingest(spark, tmp_path, {"s/part-0": [HEADER, shard_line("u1")]}, ["s"])
    job = ingest(spark, tmp_path, {"s/part-2": [shard_line("u4")]}, ["s"])
    assert_same_rows(
        job.read().select("seq", "tdid"), enumerate(["u1", "u2", "u3", "u4"], 1)
    )
    assert job.read_quarantine().isEmpty()


def test_ingests_file_that_arrives_before_its_manifest_entry(spark, tmp_path):
    shards = {"early": [HEADER, shard_line("u1")], "listed": [HEADER, shard_line("u2")]}
    job = ingest(spark, tmp_path, shards, ["listed"])
    assert [row.file.rpartition("/")[2] for row in job.unlisted_files().collect()] == [
        "early"
    ]

    for _ in range(2):
        job = ingest(spark, tmp_path, {}, ["early", "listed"])

    assert_same_rows(job.read().select("seq", "tdid"), [(1, "u1"), (2, "u2")])
    assert job.unlisted_files().isEmpty()


def test_preserves_shard_order_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    shards = {
        "narrow": ["u4,game"],
        "parts/part-1": [shard_line("u2"), HEADER],
        "parts/part-0": [HEADER, shard_line("u1"), 'made up and bro"ken'],
    }
    manifest = build_month_manifest(spark, "m", ["parts"], ["narrow", "never arrives"])
    job = ShardIngest(
        spark, str(tmp_path / "job"), write_shards(tmp_path / "in", shards), manifest
    )

    run_with_failure_and_restart(job, job.arrivals(files_per_batch=1), monkeypatch)

    assert [row.tdid for row in job.read().orderBy("seq").collect()] == [
        "u1",
        "u2",
        "tdid",
    ]
    assert_same_rows(
        job.read_quarantine().select("path", "line_no", "reason"),
        [("parts", 3, "invalid"), ("narrow", 1, "wrong_width")],
    )
