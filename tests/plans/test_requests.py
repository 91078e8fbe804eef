from tabfit.plans.requests import jobs, sql
from tests.plans.checks import parametrize_queries


@parametrize_queries(
    (jobs.request_validation, sql.VALIDATION),
    (jobs.request_daily_rejects_stream, sql.DAILY_REJECTS),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)
