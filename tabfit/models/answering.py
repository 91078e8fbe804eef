"""Score typed requests with a fitted model, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.values import format_error_message
from tabfit.models.base import SCORED, TabularModel
from tabfit.operators.frames import require_columns
from tabfit.sources.forms import BAD_INPUT, RequestSchema
from tabfit.sources.quarantine import Screened


def score_requests(
    requests: DataFrame, schema: RequestSchema, model: TabularModel
) -> Screened:
    """Add a ``status`` to every request, and model outputs to those with status ``scored``.

    Requests that are malformed or contain unseen categories are quarantined with a reason listing
    the affected fields. Fails fast if the schema is missing any model feature, since no request
    could be scored.
    """
    require_columns(schema.types, model.encoder.features.names)
    scored = model.score(schema.parse(requests))
    reason = F.coalesce(
        "reason", format_error_message("unseen categories", F.col("unseen_features"))
    )
    status = (
        F.when(reason.isNull(), SCORED)
        .when(schema.is_too_short(), schema.too_short_status)
        .otherwise(BAD_INPUT)
    )
    result = Screened.by(
        scored.withColumn("status", status),
        reason,
        drop=[*schema.types, "unseen_features"],
    )
    return result.blank_quarantined(*model.outputs)
