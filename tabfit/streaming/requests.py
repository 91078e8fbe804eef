"""Process streams of typed requests that may arrive late or be duplicated."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.models.answering import score_requests
from tabfit.models.base import TabularModel
from tabfit.sources.forms import OK, UNKNOWN_MODEL, RequestSchema, validate_requests
from tabfit.sources.quarantine import Screened
from tabfit.streaming.ingest import ingest_text_files
from tabfit.streaming.runs import StreamRun


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, regardless of how late a duplicate arrives.

    A watermark would evict ids and drop late requests, so the state keeps every id and should be
    stored on disk. Streaming deduplication has no map-side step and would send all duplicates of a
    request to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["request_id"], return_index=True)
            yield batch.take(first_indices)

    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )


def score_request_stream(
    requests: DataFrame, schema: RequestSchema, model: TabularModel, run: StreamRun
) -> Screened:
    """Score requests for the schema's model and append one result per request to ``answers``.

    Lines are scored before the shuffle, so raw text is shuffled only for rejected requests.
    """
    scored = score_requests(schema.addressed(requests), schema, model)
    return run.with_state_on_disk().append(
        Screened(deduplicate_requests(scored.lines)), "answers"
    )


def score_request_files(
    spark: SparkSession,
    path: str,
    schema: RequestSchema,
    model: TabularModel,
    run: StreamRun,
) -> Screened:
    """Score every line of the text files arriving at ``path`` and append to the ``answers`` table.

    A request is identified by ``file_path`` and ``line_no``, so identical lines are each scored and
    no state is needed. The ``request`` column holds the raw text.
    """

    def score_lines(lines: DataFrame) -> Screened:
        return score_requests(
            lines.withColumn("request", F.col("raw_line")), schema, model
        )

    return ingest_text_files(spark, path, score_lines, run, "answers")


def track_daily_rejects(
    requests: DataFrame, schemas: Sequence[RequestSchema], run: StreamRun
) -> DataFrame:
    """Maintain distinct and rejected request counts per day and model in ``daily_rejects``.

    Requests for a model without a schema are rejected and counted under the name ``other``. Lines
    are validated before the shuffle, so only the validation results are shuffled.
    """
    model_name = F.when(F.col("status") == UNKNOWN_MODEL, "other").otherwise(
        F.col("model_name")
    )
    validated_df = validate_requests(requests, schemas).select(
        "request_id",
        F.to_date("sent_at").alias("sent_on"),
        model_name.alias("model_name"),
        (F.col("status") != OK).alias("rejected"),
    )
    daily_counts = (
        deduplicate_requests(validated_df)
        .groupBy("sent_on", "model_name")
        .agg(
            F.count("*").alias("n_requests"), F.count_if("rejected").alias("n_rejected")
        )
    )
    return run.with_state_on_disk().publish(daily_counts, "daily_rejects")
