import math

import numpy as np

from tabfit.plans.catalog import CELL_MEASUREMENTS
from tabfit.plans.cells import jobs, sql
from tests import brute_force
from tests.plans.checks import parametrize_queries
from tests.support import Tables, assert_same_rows


def archive_components(tables: Tables) -> brute_force.Components:
    samples = brute_force.filter_complete(
        tables.rows("cell_samples"), CELL_MEASUREMENTS
    )
    return brute_force.Components(brute_force.to_matrix(samples, CELL_MEASUREMENTS))


def well_formed_lines(tables: Tables) -> dict[int, list[float]]:
    vectors_by_line_id = {}
    for row in tables.rows("cell_lines"):
        first_field, *fields = row["raw_line"].split(",")
        values = [brute_force.parse(field, "double") for field in fields]
        is_parseable = None not in (brute_force.parse(first_field, "int"), *values)
        if row["line_no"] > 1 and len(values) == 30 and is_parseable:
            vectors_by_line_id[row["line_id"]] = values
    return vectors_by_line_id


def expected_projections(
    vectors: dict[int, list], components: brute_force.Components | None = None
) -> list:
    x = np.array(list(vectors.values()))
    projected = (components or brute_force.Components(x)).project(x)
    return [(key, *row) for key, row in zip(vectors, projected)]


@parametrize_queries(
    (jobs.cell_lines_load, sql.PARSED_LINES),
    (jobs.cell_scaled_vectors, sql.SCALED_VECTORS),
)
def test_query_matches_reference_sql(tables, query, statement):
    tables.assert_matches_sql(query, statement)


def test_pca_job_fits_and_projects_input_files(tables):
    assert_same_rows(
        tables.run(jobs.cell_pca_job), expected_projections(well_formed_lines(tables))
    )


def test_stream_projects_lines_with_pca_fitted_on_archive(tables):
    expected = expected_projections(
        well_formed_lines(tables), archive_components(tables)
    )
    assert_same_rows(tables.run(jobs.cell_projection_stream), expected)


def test_explained_variance(tables):
    eigenvalues = archive_components(tables).eigenvalues
    variance_ratios = eigenvalues / eigenvalues.sum()
    expected = zip(range(1, 5), eigenvalues, variance_ratios, variance_ratios.cumsum())
    assert_same_rows(tables.run(jobs.cell_pca_variance), expected)


def test_loadings(tables):
    expected = [
        (component_no, name, loading)
        for component_no, component in enumerate(
            archive_components(tables).vectors.T, start=1
        )
        for name, loading in zip(CELL_MEASUREMENTS, component)
    ]
    assert_same_rows(tables.run(jobs.cell_pca_loadings), expected)


def test_only_complete_finite_embeddings_are_projected(tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in tables.rows("embeddings")
        if len(row["embedding"] or ()) == 64
        and all(
            value is not None and math.isfinite(value) for value in row["embedding"]
        )
    }
    assert_same_rows(
        tables.run(jobs.embedding_pca_scores), expected_projections(vectors)
    )
