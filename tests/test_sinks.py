"""Tests for publishing to folders, databases and the catalog."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.tables import day
from tillwise.errors import ConfigurationError, PublishError
from tillwise.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tillwise.sinks import folder as folder_sink
from tillwise.sinks.folder import FolderSink
from tillwise.sinks.merges import upsert
from tillwise.sinks.partitioning import partition_by_date, partition_by_hash

SCHEMA = "id bigint, note string, amount decimal(18,2), sold date"
OLD_ROWS = [(0, "old", None, None)]
NEW_ROWS = [
    (1, "0 ", Decimal("-0.01"), day("1850-01-01")),
    (1, "0 ", Decimal("-0.01"), day("1850-01-01")),
    (2, "會員 " + "x" * 40_000, Decimal("9999999999999999.99"), day("2024-02-29")),
    (None, None, None, None),
]


def create_failing_df(spark):
    return spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))


def test_open_release_is_isolated_from_later_writes(spark, results):
    results.replace_tables({"a": spark.range(1), "b": spark.range(1)})
    snapshot = results.latest()
    results.replace_tables({"a": spark.range(2), "b": spark.range(2)})
    assert (snapshot.read("a").count(), snapshot.read("b").count()) == (1, 1)
    assert results.read("b").count() == 2


def test_second_concurrent_commit_fails(spark, results):
    with pytest.raises(PublishError), results.publish() as stale_draft:
        stale_draft.put("a", spark.range(1))
        results.replace_tables({"a": spark.range(2)})
    assert results.read("a").count() == 2
    assert results.unused_paths(keep=1) == []


def test_rejects_path_traversal_in_table_name(spark, results):
    with pytest.raises(ConfigurationError):
        results.replace_tables({"../elsewhere": spark.range(1)})


def test_unused_paths_are_listed_but_never_removed(spark, results):
    for name in ("kept", "renewed", "renewed", "renewed"):
        results.replace_tables({name: spark.range(1)})
    releases, folders = (
        sorted(map(str, Path(results.root).glob(f"{subdir}/0*")))
        for subdir in ("releases", "data")
    )
    with results.publish():
        assert results.unused_paths(keep=2) == releases[:2] + folders[1:2]
        assert results.unused_paths(keep=1) == releases[:3] + folders[1:3]
    assert all(Path(path).exists() for path in releases + folders)


def test_reader_sees_latest_release_from_another_writer(spark, results):
    writer = FolderSink(spark, results.root)
    for row_counts in ([1], [2, 3]):
        for row_count in row_counts:
            writer.replace_tables({"a": spark.range(row_count)})
        assert results.read("a").count() == row_counts[-1]


@pytest.mark.parametrize(
    ("grain", "untouched"), [("day", 2), ("month", 1), ("year", 0)]
)
def test_upsert_rewrites_only_affected_partitions(spark, results, grain, untouched):
    def create_df(*rows):
        return spark.createDataFrame([(day(d), n) for d, n in rows], "date date, n int")

    with results.publish() as draft:
        initial_df = create_df(("2024-01-05", 1), ("2024-02-05", 2), ("2024-02-06", 3))
        draft.put("days", initial_df, partition_by_date(grain=grain))
    files_before = set(results.read("days").inputFiles())
    with results.publish() as draft:
        upsert(draft, "days", create_df(("2024-02-06", 4), ("2024-03-01", 5)), ["date"])
    assert_rows_equal(results.read("days").select("n"), [(1,), (2,), (4,), (5,)])
    assert (
        len(files_before.intersection(results.read("days").inputFiles())) == untouched
    )


def test_repeated_appends_are_compacted(spark, results, monkeypatch):
    monkeypatch.setattr(folder_sink, "MAX_FOLDERS_PER_PARTITION", 2)
    with results.publish() as draft:
        draft.define("log", spark.range(0).schema, partition_by_hash("id", 1))
    for row_id in range(5):
        with results.publish() as draft:
            draft.append("log", spark.range(row_id, row_id + 1))
    assert_rows_equal(results.read("log"), [(row_id,) for row_id in range(5)])
    assert len(results.read("log").inputFiles()) <= 2


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = Path(create_scratch_folder(spark))
        assert scoped_folder.exists() and scoped_folder.parent == Path(
            get_shared_folder(spark)
        )
    assert not scoped_folder.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(("grain", "files"), [("day", 3), ("week", 1), ("month", 2)])
def test_date_range_read_prunes_partitions(spark, tmp_path, grain, files):
    results = FolderSink(spark, str(tmp_path), grain)
    days = spark.range(-1, 70).select(
        F.date_add(F.lit(day("2024-01-01")), F.col("id").cast("int"))
    )
    results.replace_tables({"days": days.toDF("date").union(spark.sql("SELECT NULL"))})
    actual = results.latest().read_days("days", day("2024-01-31"), day("2024-02-02"))
    assert_rows_equal(
        actual, [(day("2024-01-31"),), (day("2024-02-01"),), (day("2024-02-02"),)]
    )
    assert len(actual.inputFiles()) == files
