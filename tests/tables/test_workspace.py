from types import SimpleNamespace

import pytest

from tabfit.tables.bounded import collect_bounded
from tabfit.tables.files import is_file
from tabfit.tables.workspace import ScratchDirectory, materialize, new_run_path


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_run_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    first_path = new_run_path(session, "job")
    second_path = new_run_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs://shared/work/tabfit/job-"
    )


def test_run_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_run_path(fake_cluster_session({}), "job")


def test_materialized_dataframe_is_backed_by_files(spark):
    materialized_df = materialize(spark.range(10), "numbers")
    assert materialized_df.inputFiles() and materialized_df.count() == 10


def test_cleanup_after_error_removes_only_scratch_tables(spark):
    with pytest.raises(KeyError), ScratchDirectory(spark) as scratch:
        scratch_df = scratch.store(spark.range(3, numPartitions=1), "numbers")
        materialized_df = materialize(scratch_df, "numbers")
        raise KeyError
    assert not is_file(spark, *scratch_df.inputFiles()) and materialized_df.count() == 3


def test_collecting_too_many_rows_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
