"""Materialize intermediate results on storage shared by all executors.

Tables that back returned DataFrames are left to the storage retention policy. Tables needed
only while a job runs go to a ``ScratchDirectory``, which is deleted afterwards.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabfit.tables.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_run_path(spark: SparkSession, name: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``; ``name`` says what it is for."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tabfit/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a Parquet table on shared storage and return that table.

    Downstream steps read the stored rows, so they see consistent data and survive executor loss.
    """
    return _write_and_reload(df, new_run_path(df.sparkSession, name))


class ScratchDirectory:
    """A temporary directory on shared storage that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> Self:
        self._folder = new_run_path(self._spark, "scratch")
        return self

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in this directory. The result is valid only until the block exits."""
        return _write_and_reload(df, f"{self._folder}/{name}-{uuid.uuid4().hex}")

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    This truncates the lineage, so Spark can clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabfit-"))
    return sc.getCheckpointDir()
