"""Versioned output directories with atomic overwrites and appends that never delete data.

Each write goes to its own subdirectory, ``table_version=<number>-<attempt>``, and is committed once
an empty marker file of that name exists under ``_committed``. Readers never see a partial write, a
failed run leaves the previous result in place, and republishing a version, as a restarted stream
does, is a no-op. A directory supports one writer at a time. Superseded versions are left to the
storage retention policy.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabfit.tables import files
from tabfit.tables.bounded import create_local_df

_COMMIT_MARKER_DIR = "_committed"
_VERSION_PREFIX = "table_version="
# Bucket commit markers by version (millions, then thousands) to keep directory listings small.
_VERSION_BUCKET_SIZES = (1_000_000, 1000)


class VersionedFolder:
    """Numbered, immutable versions of anything that Spark can write to a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self, since: int = 0) -> dict[int, str]:
        """Map each committed version from ``since`` onward to its path, in ascending order."""
        return dict(
            sorted(takewhile(lambda entry: entry[0] >= since, self._newest_first()))
        )

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version for version, _ in self._newest_first()), -1)

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        for _, path in self._newest_first():
            return path
        raise FileNotFoundError(f"Nothing has been published to {self.path}")

    def commit(self, write: Callable[[str], None], version: int | None = None) -> str:
        """Write a version with the ``write`` callback and commit it, unless already committed.

        Defaults to the next version. Returns the version's path.
        """
        if version is None:
            version = self.latest_version() + 1
        elif committed_path := self.versions(since=version).get(version):
            return committed_path
        name = f"{_VERSION_PREFIX}{version:010d}-{uuid.uuid4().hex}"
        write(f"{self.path}/{name}")
        bucket_dir = "/".join(
            f"{version - version % size:010d}" for size in _VERSION_BUCKET_SIZES
        )
        files.touch(self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{bucket_dir}/{name}")
        return f"{self.path}/{name}"

    def _newest_first(
        self, marker_dir: str = _COMMIT_MARKER_DIR
    ) -> Iterator[tuple[int, str]]:
        """Yield committed ``(version, path)`` pairs, newest first.

        Listing is lazy, so a stream with a long history lists only its most recent marker buckets.
        """
        names = files.names_matching(self.spark, f"{self.path}/{marker_dir}/*")
        if marker_dir == _COMMIT_MARKER_DIR:
            # Unbucketed markers written by earlier releases predate all bucketed ones.
            names = sorted(names, key=str.isdigit, reverse=True)
        for name in names:
            if name.isdigit():
                yield from self._newest_first(f"{marker_dir}/{name}")
            elif name.startswith(_VERSION_PREFIX):
                yield int(
                    name.removeprefix(_VERSION_PREFIX).partition("-")[0]
                ), f"{self.path}/{name}"


class VersionedTable(VersionedFolder):
    """A Parquet table whose versions are either full snapshots or appended batches."""

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a version and return the stored rows.

        A DataFrame from ``create_local_df`` is written as a single file, preserving its row order.
        """
        writer = (df.coalesce(1) if df.isLocal() else df).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._rows([self.commit(writer.parquet, version)], df.schema)

    def latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.spark.read.parquet(self.latest_path())

    def read(
        self, schema: StructType, since: int = 0, before: int | None = None
    ) -> DataFrame:
        """Read the union of the versions in ``[since, before)``, which may be empty."""
        entries = self.versions(since).items()
        paths = [
            path for version, path in entries if before is None or version < before
        ]
        return self._rows(paths, schema)

    def read_versions(self, schema: StructType, versions: Collection[int]) -> DataFrame:
        """Read the union of the given committed versions."""
        paths_by_version = self.versions(since=min(versions)) if versions else {}
        return self._rows([paths_by_version[version] for version in versions], schema)

    def _rows(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("table_version")
