"""Helpers for building column references and predicates."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def is_finite(value: Column) -> Column:
    """Check for a finite value. NaN fails because Spark orders it above infinity; null stays null."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Check whether all numbers in a non-empty array are finite, ignoring nulls."""
    return is_finite(F.array_min(values)) & is_finite(F.array_max(values))


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false so that it can be safely negated."""
    return condition.eqNullSafe(True)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Comma-join the names whose condition is true, in order, or return an empty string."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def format_error_message(prefix: str, names: Column) -> Column:
    """Return ``<prefix>: <names>``, or null if ``names`` is empty."""
    return F.nullif(F.concat(F.lit(f"{prefix}: "), names), F.lit(f"{prefix}: "))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse the value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expressions. For parsed
    text, this splits the line again for every field the filter references. Filters on the output
    of ``explode`` cannot be pushed down, so exploding a single-element array prevents this.
    """
    return F.explode(F.array(value))
