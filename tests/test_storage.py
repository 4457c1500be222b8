"""Tests for month-partitioned tables and revision journals."""

import csv
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playgauge.plans.joins import create_local_table
from playgauge.sources import monthly
from playgauge.sources.journal import Journal
from tests.odd_data import MONTHS
from tests.support import assert_same_rows, file_states, fail_before_commit

SCHEMA = "first string, date string, last string"
FORMATS = [
    (monthly.write_monthly_csv, monthly.read_monthly_csv),
    (monthly.write_monthly_table, monthly.read_monthly_table),
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ',"\\\r\n\t\0 #aé\ufeff\x1a'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(text, "m", text) for text in [None, "NA", "null", " 007 ", *texts]]
    monthly.write_monthly_csv(create_local_table(spark, rows, SCHEMA), str(tmp_path))
    assert_same_rows(monthly.read_monthly_csv(spark, str(tmp_path), SCHEMA), rows)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=40))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, values):
    rows = [(first, "m", last) for first, last in values]
    table_dir = str(tmp_path_factory.mktemp("csv"))
    monthly.write_monthly_csv(create_local_table(spark, rows, SCHEMA), table_dir)
    assert_same_rows(monthly.read_monthly_csv(spark, table_dir, SCHEMA), rows)


def test_large_month_partition_is_sorted_across_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(2000).select(F.hash("id").alias("key"), lit("m").alias("date"))
    monthly.write_monthly_csv(df, str(tmp_path), ["key"])
    files = sorted(tmp_path.glob("date=m/*.csv"))
    keys = [
        int(row["key"])
        for file in files
        for row in csv.DictReader(file.read_text().split())
    ]
    assert len(files) > 1
    assert len(keys) == 2000 and keys == sorted(keys)


@pytest.mark.parametrize(("write", "read"), FORMATS)
def test_write_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, write, read
):
    table_dir = str(tmp_path)
    old_rows = [("old", month, "x") for month in ["kept", "replaced", *MONTHS]]
    write(create_local_table(spark, old_rows, SCHEMA), table_dir)
    untouched_files = file_states(tmp_path / "date=kept")

    new_rows = [("new", "replaced", "y")]
    write(
        create_local_table(spark, new_rows, SCHEMA),
        table_dir,
        months=["replaced", "never written", *MONTHS],
    )

    assert_same_rows(read(spark, table_dir, SCHEMA), old_rows[:1] + new_rows)
    assert file_states(tmp_path / "date=kept") == untouched_files


def test_journal_reads_only_committed_revisions(spark, tmp_path):
    def make_df(*values):
        return create_local_table(
            spark, [(first, date, None) for first, date in values], SCHEMA
        )

    journal = Journal(spark, str(tmp_path), SCHEMA)
    assert journal.read().count() == 0
    journal.append(make_df(("old", "1"), ("old", "2")))
    with fail_before_commit(), pytest.raises(InterruptedError):
        journal.append(make_df(("half", "1")))
    assert_same_rows(journal.read_latest_months(), make_df(("old", "1"), ("old", "2")))

    journal.append(make_df(("new", "2")))
    journal.commit(make_df(("repeated", "2")), 1)

    assert list(journal.revisions()) == [0, 1]
    assert_same_rows(journal.read_latest_months(), make_df(("old", "1"), ("new", "2")))
    assert_same_rows(journal.read_last(), make_df(("new", "2")))


def test_compaction_preserves_read_results_and_commit_idempotency(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    journal = Journal(spark, str(tmp_path), "id bigint", by_month=False)
    for revision in range(21):
        journal.commit(spark.range(revision, revision + 1, numPartitions=1), revision)
        if revision == 3:
            with fail_before_commit(), pytest.raises(InterruptedError):
                journal.compact(sum_ids)
        journal.compact(sum_ids)
    journal.commit(spark.range(1000), 2)

    assert list(journal.revisions()) == [15, 19, 20]
    assert sum_ids(journal.read()).first().id == sum(range(21))
    assert journal.read_revision(19).collect() == [(19,)]
