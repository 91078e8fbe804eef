"""File system operations missing from the DataFrame API, for any storage Spark can access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def names_matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base names of the paths matching a glob pattern, in descending order."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    sorted_statuses = file_system.globStatus(hadoop_path) or ()
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
