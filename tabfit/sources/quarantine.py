"""Accept valid input lines and quarantine invalid ones in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import with_pushdown_barrier
from tabfit.tables.versions import VersionedTable

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Columns that trace a line back to its source. An input may have only some of them.
_LINEAGE_COLUMNS = ("request_id", "line_id", "file_id", "file_path", "line_no")


@dataclass(frozen=True)
class Screened:
    """A batch or stream of parsed lines, each with an ``outcome``: accepted or quarantined.

    Only quarantined lines have a ``reason`` and keep their ``raw_line``.
    """

    lines: DataFrame

    @classmethod
    def by(cls, parsed: DataFrame, reason: Column, drop: Sequence[str] = ()) -> Self:
        """Quarantine the lines with a non-null ``reason``, then ``drop`` helper columns."""
        validated = parsed.withColumn("reason", reason).drop(*drop)
        validated = validated.withColumn(
            "reason", with_pushdown_barrier(F.col("reason"))
        )
        is_invalid = F.col("reason").isNotNull()
        outcome = F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED)
        raw_line = F.when(is_invalid, F.col("raw_line"))
        return cls(validated.withColumns({"raw_line": raw_line, "outcome": outcome}))

    @property
    def accepted(self) -> DataFrame:
        """The valid lines with their parsed columns."""
        return self.lines.filter(F.col("outcome") == ACCEPTED).drop(
            "raw_line", "reason", "outcome"
        )

    @property
    def quarantined(self) -> DataFrame:
        """The invalid lines with their lineage columns, rejection reason and raw text."""
        invalid_lines = self.lines.filter(F.col("outcome") == QUARANTINED)
        return invalid_lines.select(
            *get_lineage_columns(self.lines), "reason", "raw_line"
        )

    def blank_quarantined(self, *names: str) -> Self:
        """Return a copy with the named columns set to null on quarantined lines."""
        is_valid = F.col("reason").isNull()
        return type(self)(
            self.lines.withColumns({n: F.when(is_valid, F.col(n)) for n in names})
        )

    def strict(self) -> Self:
        """Return a copy where reading an invalid line fails the query with its lineage and reason."""
        details = F.to_json(F.struct(*get_lineage_columns(self.lines), "reason"))
        error = F.raise_error(F.concat(F.lit("Bad line: "), details)).cast("string")
        return self.by(self.lines, F.when(F.col("reason").isNotNull(), error))

    def store(self, table_dir: str) -> Self:
        """Overwrite the table in ``table_dir`` and return a result backed by the stored data.

        A single write covers the accepted and quarantined partitions, keeping them consistent.
        """
        table = VersionedTable(self.lines.sparkSession, table_dir)
        return type(self)(table.publish(self.lines, partition_by=["outcome"]))


def get_lineage_columns(lines: DataFrame) -> list[str]:
    """Return the names of the lineage columns present in ``lines``."""
    return [name for name in _LINEAGE_COLUMNS if name in lines.columns]
