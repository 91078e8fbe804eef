from tabfit.plans.audits import jobs, sql
from tests.plans.checks import parametrize_queries


@parametrize_queries(
    (jobs.export_schema_inference, sql.INFERRED_TYPES),
    (jobs.file_width_audit, sql.FILE_WIDTHS),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_cardinality_estimates_are_within_two_percent(tables):
    sources = {name: tables.rows(name) for name in ("bank_contacts", "passengers")}
    estimates = tables.run(jobs.category_cardinality_estimate)
    assert (
        len({(row["source"], row["column_name"]) for row in estimates})
        == len(estimates)
        == 11
    )
    for row in estimates:
        values = [record[row["column_name"]] for record in sources[row["source"]]]
        non_null = [value for value in values if value is not None]
        assert row["n"] == len(non_null)
        assert abs(row["n_categories"] - len(set(non_null))) <= 0.02 * len(
            set(non_null)
        )
