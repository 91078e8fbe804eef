"""Named datasets with declared schemas, with Parquet, CSV and streaming readers."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfit.sources.readers import read_csv_header, read_csv, build_schema, snake_case
from tabfit.tables import files

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Dataset:
    """A table's name and column types. The first column is the key.

    ``aliases`` maps alternative header names, in snake case, to the canonical column names.
    """

    name: str
    types: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return build_schema(self.types)

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def value_columns(self) -> tuple[str, ...]:
        """The names of all non-key columns."""
        return tuple(self.types)[1:]

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name, data_type in self.types.items() if data_type == "string"
        )

    def types_of(self, names: tuple[str, ...]) -> dict[str, str]:
        """Return the types of the named columns, in the order given."""
        return {name: self.types[name] for name in names}

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<name>.parquet``, either a single file or a directory, from ``data_dir``."""
        return spark.read.parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the Parquet table as a file stream, using the declared schema."""
        return stream_parquet(spark, f"{data_dir}/{self.name}.parquet", self.schema)

    def from_csv(
        self,
        spark: SparkSession,
        path: str,
        infer_types: bool = False,
        sep: str = ",",
        mode: str = "FAILFAST",
    ) -> DataFrame:
        """Read the table from CSV files whose shared header lists the columns in any order.

        Uses the declared types unless ``infer_types`` is set; undeclared columns are strings.
        If the key column is missing, a surrogate key is generated from each row's input position.
        It depends on how Spark partitions the files, so write the rows out before relying on it.
        """
        header = read_csv_header(spark, path, sep)
        names = [self.aliases.get(name, name) for name in map(snake_case, header)]
        declared_types = {
            raw_name: self.types.get(name, "string")
            for raw_name, name in zip(header, names)
        }
        types = None if infer_types else declared_types
        df = read_csv(spark, path, types, infer_types, sep, mode).toDF(*names)
        surrogate_key = F.monotonically_increasing_id().alias(self.key)
        return df if self.key in names else df.select(surrogate_key, "*")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    reader = spark.readStream.schema(schema)
    if files.is_file(spark, path):
        # A file stream cannot read a single file path, so use a glob that matches only that file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
