"""Parse sparse examples in LIBSVM format: a label, then space-separated ``index:value`` pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, matches, parse_as
from tabfit.functions.values import all_finite, null_as_false
from tabfit.sources.quarantine import Screened, get_lineage_columns

_PAIRS_AFTER_LABEL = f"[^ ]++(?: ++{INTEGER_PATTERN}:{DECIMAL_PATTERN})*+"


def parse_sparse_lines(lines: DataFrame, labelled: bool = True) -> Screened:
    """Parse ``raw_line`` into ``label``, ``feature_indices`` and ``feature_values``.

    Input indices must be 1-based and strictly ascending; output indices are 0-based. Explicit zeros
    are kept. Blank lines and comments starting with ``#`` are skipped.
    If ``labelled`` is false, any first token without a colon is accepted as the label.
    """
    text = F.trim("raw_line")
    index_tokens = F.regexp_extract_all(text, F.lit(" ([^ :]++):"))
    value_tokens = F.regexp_extract_all(text, F.lit(":([^ ]++)"))
    parsed = lines.filter((text != "") & ~text.startswith("#")).select(
        *get_lineage_columns(lines),
        parse_as(F.substring_index(text, " ", 1), "double").alias("label"),
        index_tokens.try_cast("array<int>").alias("feature_indices"),
        value_tokens.try_cast("array<double>").alias("feature_values"),
        "raw_line",
    )

    indices = F.col("feature_indices")
    values = F.col("feature_values")
    # An index that overflows 32 bits was cast to null, and nulls sort first.
    sorted_indices = F.sort_array(indices)
    reason = (
        F.when(F.col("label").isNull() & labelled, "the label is not a decimal")
        .when(F.substring_index(text, " ", 1).contains(":"), "the line has no label")
        .when(~matches(text, _PAIRS_AFTER_LABEL), "a token is not index:value")
        .when(F.size(indices) == 0, None)
        .when(~null_as_false(F.get(sorted_indices, 0) >= 1), "an index is out of range")
        .when(indices != F.array_distinct(sorted_indices), "the indices do not ascend")
        .when(~all_finite(values), "a value overflows")
    )
    result = Screened.by(parsed, reason).blank_quarantined(
        "feature_indices", "feature_values"
    )
    zero_based_indices = F.transform(indices, lambda index: index - 1)
    return Screened(result.lines.withColumn("feature_indices", zero_based_indices))
