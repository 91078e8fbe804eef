import pytest
from pyspark.sql import functions as F

from tabfit.tables import files
from tabfit.tables.versions import VersionedFolder, VersionedTable
from tests.support import assert_same_rows


def test_latest_returns_newest_snapshot_and_older_versions_remain_readable(
    spark, folder
):
    table = VersionedTable(spark, folder)
    first_df = table.publish(spark.range(2))
    table.publish(spark.range(5, 6))
    assert_same_rows(table.latest(), [(5,)])
    assert_same_rows(first_df, [(0,), (1,)])
    assert_same_rows(table.read(first_df.schema), [(0,), (1,), (5,)])
    assert_same_rows(table.read(first_df.schema, since=1), [(5,)])
    assert_same_rows(table.read(first_df.schema, before=1), first_df)


def test_versions_are_sorted_numerically(spark, folder):
    versioned_dir = VersionedFolder(spark, folder)
    paths = {
        version: versioned_dir.commit(lambda path: None, version)
        for version in (10, 100, 2, 9, 11)
    }
    assert list(versioned_dir.versions(since=9)) == [9, 10, 11, 100]
    assert (versioned_dir.latest_version(), versioned_dir.latest_path()) == (
        100,
        paths[100],
    )


def test_recent_versions_are_found_without_listing_old_commit_markers(
    spark, folder, monkeypatch
):
    versioned_dir = VersionedFolder(spark, folder)
    versions = [0, 1, 999, 1000, 999_999, 1_000_000, 1_001_000, 1_001_001]
    for version in versions:
        versioned_dir.commit(lambda path: None, version)
    assert list(versioned_dir.versions()) == versions

    listed_markers = []
    original_names_matching = files.names_matching

    def spy_names_matching(spark, pattern):
        names = list(original_names_matching(spark, pattern))
        listed_markers.extend(name for name in names if not name.isdigit())
        return iter(names)

    monkeypatch.setattr(files, "names_matching", spy_names_matching)
    assert list(versioned_dir.versions(since=versions[-1])) == versions[-1:]
    assert len(listed_markers) == 2


def test_versions_with_unsharded_commit_markers_are_treated_as_oldest(spark, folder):
    files.touch(spark, f"{folder}/_committed/table_version=0000000004-attempt")
    versioned_dir = VersionedFolder(spark, folder)
    latest_path = versioned_dir.commit(lambda path: None)
    assert (list(versioned_dir.versions()), versioned_dir.latest_path()) == (
        [4, 5],
        latest_path,
    )


def test_republishing_committed_version_is_noop(spark, folder):
    table = VersionedTable(spark, folder)
    table.publish(spark.range(1), version=7)
    assert_same_rows(table.publish(spark.range(9), version=7), [(0,)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, folder):
    table = VersionedTable(spark, folder)
    with pytest.raises(Exception, match="disk on fire"):
        table.publish(
            spark.range(3).select(F.raise_error("disk on fire").cast("long")), 0
        )
    with pytest.raises(FileNotFoundError):
        table.latest()
    assert table.read(spark.range(0).schema).count() == 0
    assert table.publish(spark.range(3), 0).count() == 3
