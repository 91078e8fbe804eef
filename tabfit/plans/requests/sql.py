"""DuckDB reference SQL for scoring request validation and daily totals."""

from tabfit.plans.requests.jobs import REQUEST_SCHEMAS
from tabfit.plans.sql import format_each, typed_fields
from tabfit.sources.forms import RequestSchema


def _missing_fields_case(form: RequestSchema) -> str:
    field_checks = format_each(
        "if(coalesce(fields[{1}], '') = '', '{0}', NULL)", form.types
    )
    return f"WHEN '{form.model_name}' THEN concat_ws(',', {field_checks})"


def _invalid_fields_case(form: RequestSchema) -> str:
    field_checks = ", ".join(
        f"if(fields[{position}] <> '' AND {parse_expr} IS NULL, '{name}', NULL)"
        for position, (name, parse_expr) in enumerate(
            typed_fields(form.types).items(), start=1
        )
    )
    return f"WHEN '{form.model_name}' THEN concat_ws(',', {field_checks})"


_VALIDATION_CTES = f"""
requests AS (
    SELECT DISTINCT request_id, sent_at, model_name, string_split(raw_line, ';') AS fields
    FROM score_requests),
checked AS (
    SELECT request_id, sent_at, model_name,
           CASE model_name {" ".join(map(_missing_fields_case, REQUEST_SCHEMAS))} END AS missing_fields,
           CASE model_name {" ".join(map(_invalid_fields_case, REQUEST_SCHEMAS))} END AS invalid_fields,
           CASE WHEN missing_fields IS NULL THEN 'unknown_model'
                WHEN missing_fields = '' AND invalid_fields = '' THEN 'ok'
                ELSE 'bad_input' END AS status
    FROM requests)"""

VALIDATION = f"""
WITH {_VALIDATION_CTES}
SELECT request_id, status, missing_fields, invalid_fields FROM checked
"""

DAILY_REJECTS = f"""
WITH {_VALIDATION_CTES}
SELECT sent_at::DATE AS sent_on, if(status = 'unknown_model', 'other', model_name) AS model_name,
       count(*) AS n_requests, count(*) FILTER (status <> 'ok') AS n_rejected
FROM checked GROUP BY 1, 2
"""
