"""Parse numeric files with a leading row number column that is missing from the header.

A reader that relies on such a header loads the row number as the first measurement and drops the
last one. This module uses an explicit schema instead: one integer, then a fixed number of decimals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from tabfit.functions.values import all_finite
from tabfit.sources.lines import filter_data_lines
from tabfit.sources.quarantine import Screened, get_lineage_columns

WRONG_FIELD_COUNT = "wrong_width"
BAD_VALUE = "bad_value"


def parse_numbered_rows(lines: DataFrame, n_measurements: int) -> Screened:
    """Parse comma-separated data lines into ``row_no`` and a ``measurements`` array.

    Both are null for a line with the wrong field count or an unparseable value.
    """
    line = F.col("raw_line")
    is_well_formed = matches(
        line, f"{INTEGER_PATTERN}(?:, *+{DECIMAL_PATTERN} *+){{{n_measurements}}}+"
    )
    fields = F.col("fields")
    parsed = (
        filter_data_lines(lines)
        .withColumn("fields", F.when(is_well_formed, F.split(line, ",")))
        .select(
            *get_lineage_columns(lines),
            fields[0].try_cast("int").alias("row_no"),
            F.slice(fields, 2, n_measurements)
            .try_cast("array<double>")
            .alias("measurements"),
            "raw_line",
        )
    )
    is_valid = F.isnotnull("row_no") & all_finite(F.col("measurements"))
    reason = (
        F.when(is_valid, None)
        .when(F.size(F.split(line, ",")) != n_measurements + 1, WRONG_FIELD_COUNT)
        .otherwise(BAD_VALUE)
    )
    return Screened.by(parsed, reason).blank_quarantined("row_no", "measurements")
