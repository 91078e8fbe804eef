"""Strict string parsers that return null for invalid input instead of raising an error.

Spark's built-in casts are too lenient for validation: they accept ``" 7"`` as an integer, ``"1d"``
as a double and ``"y"`` as a boolean. Failed casts are also slow, so input is checked against a
regex before casting.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.values import is_finite

# Possessive quantifiers prevent backtracking, keeping match time linear in the input length.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Literals used for non-finite doubles in exported files.
NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def can_parse_as(
    text: Column, data_type: str, non_finite: Collection[str] = ()
) -> Column:
    """Check whether the text is a valid literal of ``data_type``.

    - ``int`` and ``bigint``: digits with an optional sign and no spaces, within the type's range.
    - ``double``: a finite decimal, optionally space-padded, or an exact ``non_finite`` literal.
    - ``boolean``: ``true`` or ``false`` (ASCII case-insensitive).
    - ``string``: any non-null text.
    """
    match data_type:
        case "string":
            return text.isNotNull()
        case "int" | "bigint":
            return matches(text, INTEGER_PATTERN) & text.try_cast(data_type).isNotNull()
        case "double":
            is_decimal = matches(text, f" *+{DECIMAL_PATTERN} *+") & is_finite(
                text.try_cast("double")
            )
            return is_decimal | text.isin(*non_finite) if non_finite else is_decimal
        case "boolean":
            return matches(text, BOOLEAN_PATTERN)
    raise ValueError(f"Cannot parse text as {data_type}")


def parse_as(text: Column, data_type: str, non_finite: Collection[str] = ()) -> Column:
    """Cast the text to ``data_type`` if it passes ``can_parse_as``; otherwise return null."""
    return F.when(can_parse_as(text, data_type, non_finite), text.try_cast(data_type))
