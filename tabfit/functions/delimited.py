"""Expressions for splitting a line of text into CSV fields.

A field that starts with a quote may contain separators, escapes quotes by doubling them, and ends
at its closing quote or, if unterminated, at the end of the line. Anything between a closing quote
and the next separator is dropped. Quotes elsewhere are literal, and backslashes are always literal.

Unlike ``from_csv``, this requires no schema and preserves each line's actual field count.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_csv_line(line: Column, sep: str = ",") -> Column:
    """Split a line into unquoted fields, preserving a trailing empty field."""
    escaped_sep = re.escape(sep)
    pattern = f'{escaped_sep}("[^"]*+(?:""[^"]*+)*+|[^{escaped_sep}]*+)'
    tokens = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)
    unquoted_fields = F.transform(tokens, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, escaped_sep)
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    field = F.get(fields, index)
    return F.when(field != "", field)


def _unquote(token: Column) -> Column:
    content = F.replace(F.substr(token, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), content).otherwise(token)
