"""Schema validation for arrays of string fields."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.delimited import field_at
from tabfit.functions.parsing import BOOLEAN_PATTERN, can_parse_as, matches
from tabfit.functions.values import format_error_message

# The common format for each type, with digit counts capped so that a match cannot overflow.
_FAST_PATH_PATTERNS = {
    "string": r"[^\n]*+",
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]*+)?+",
    "boolean": BOOLEAN_PATTERN,
}


class Record:
    """A ``fields`` array matched by position to ``types``, a mapping of column name to data type.

    As a fast path, one regex match validates a line whose fields all use common formats. Other
    lines are validated field by field with a higher-order array function, because a separate
    expression per field would generate a method too large for the JVM to compile.
    """

    def __init__(
        self,
        fields: Column,
        types: Mapping[str, str],
        required: Collection[str] = (),
        non_finite: Collection[str] = (),
    ):
        self._fields = fields
        self._leading = F.slice(F.coalesce(fields, F.array()), 1, len(types))
        self._types = types
        self._required = required
        self._non_finite = non_finite

    def columns(self, valid: Column) -> list[Column]:
        """Return one typed column per field, null for empty optional fields and invalid lines."""
        fields = F.when(valid, self._fields)

        def cast_field(index: int, name: str) -> Column:
            text = (
                F.get(fields, index)
                if name in self._required
                else field_at(fields, index)
            )
            return text.try_cast(self._types[name]).alias(name)

        return [cast_field(index, name) for index, name in enumerate(self._types)]

    def missing(self) -> Column:
        """Return the comma-separated names of required fields that are missing or empty."""
        if not self._required:
            return F.lit("")

        def is_missing(text: Column, name: Column) -> Column:
            return (text.isNull() | (text == "")) & name.isin(*self._required)

        all_populated = self._all_present() & ~F.array_contains(self._leading, "")
        return F.when(all_populated, "").otherwise(self._names_where(is_missing))

    def invalid(self) -> Column:
        """Return the comma-separated names of non-empty fields that fail type validation."""

        def is_invalid(text: Column, name: Column) -> Column:
            type_mismatches = [
                F.when(
                    name.isin(*self._names_of(dtype)),
                    ~can_parse_as(text, dtype, self._non_finite),
                )
                for dtype in dict.fromkeys(self._types.values())
            ]
            return F.when(text != "", F.coalesce(*type_mismatches))

        pattern = r"\n".join(
            f"(?:{_FAST_PATH_PATTERNS[dtype]})?+" for dtype in self._types.values()
        )
        matches_fast_path = self._all_present() & matches(
            F.array_join(self._leading, "\n"), pattern
        )
        return F.when(matches_fast_path, "").otherwise(self._names_where(is_invalid))

    def faults(self) -> Column:
        """Return an error message listing missing and invalid fields, or null if there are none."""
        missing = format_error_message("missing fields", self.missing())
        invalid = format_error_message("invalid fields", self.invalid())
        return F.nullif(F.concat_ws("; ", missing, invalid), F.lit(""))

    def _all_present(self) -> Column:
        return F.size(self._fields) >= len(self._types)

    def _names_of(self, data_type: str) -> list[str]:
        return [name for name, dtype in self._types.items() if dtype == data_type]

    def _names_where(self, predicate: Callable[[Column, Column], Column]) -> Column:
        def name_if_matching(text: Column, name: Column) -> Column:
            return F.when(predicate(text, name), name)

        return F.array_join(
            F.zip_with(self._leading, F.lit(list(self._types)), name_if_matching), ","
        )
