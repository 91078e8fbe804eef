"""Parsing of user-entered requests, each one line of unquoted, semicolon-separated values.

A request table has ``request_id``, ``session_id``, ``sent_at``, ``model_name`` and ``raw_line``.
Rows with the same ``request_id`` are duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.records import Record
from tabfit.sources.quarantine import Screened

OK = "ok"
BAD_INPUT = "bad_input"
UNKNOWN_MODEL = "unknown_model"


@dataclass(frozen=True)
class RequestSchema:
    """The ordered, typed fields required in a request to one model.

    A line is valid if every field is present, non-empty and of the declared type. Extra fields are
    ignored. ``too_short_status`` is the response status for a line with too few fields.
    """

    model_name: str
    types: Mapping[str, str]
    too_short_status: str = BAD_INPUT

    def addressed(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose ``model_name`` exactly matches this model."""
        return requests.filter(F.col("model_name") == self.model_name)

    def is_too_short(self) -> Column:
        """Check whether ``raw_line`` has fewer fields than the schema. A null line has no fields."""
        return F.coalesce(F.array_size(_fields()), F.lit(0)) < len(self.types)

    def parse(self, requests: DataFrame) -> DataFrame:
        """Add one typed column per field, and an error ``reason`` for invalid lines."""
        record = Record(F.col("_fields"), self.types, required=self.types)
        return (
            requests.withColumn("_fields", _fields())
            .withColumn("reason", record.faults())
            .select(
                *requests.columns, *record.columns(valid=F.isnull("reason")), "reason"
            )
        )

    def screen(self, requests: DataFrame) -> Screened:
        """Parse the requests and quarantine the invalid ones."""
        return Screened.by(self.parse(requests), F.col("reason"))


def validate_requests(
    requests: DataFrame, schemas: Sequence[RequestSchema]
) -> DataFrame:
    """Validate each request against its model's schema, covering all schemas in a single pass.

    Adds ``status``, plus ``missing_fields`` and ``invalid_fields`` as comma-separated names in
    schema order. Both lists are null for a model with no schema.
    """
    missing, invalid = [], []
    for schema in schemas:
        record = Record(F.col("_fields"), schema.types, required=schema.types)
        matches_model = F.col("model_name") == schema.model_name
        missing.append(F.when(matches_model, record.missing()))
        invalid.append(F.when(matches_model, record.invalid()))
    error_columns = {
        "missing_fields": F.coalesce(*missing),
        "invalid_fields": F.coalesce(*invalid),
    }
    errors = F.concat("missing_fields", "invalid_fields")
    status = (
        F.when(errors.isNull(), UNKNOWN_MODEL)
        .when(errors == "", OK)
        .otherwise(BAD_INPUT)
    )
    validated = requests.withColumn("_fields", _fields()).withColumns(error_columns)
    return validated.withColumn("status", status).drop("_fields")


def _fields() -> Column:
    return F.split("raw_line", ";")
