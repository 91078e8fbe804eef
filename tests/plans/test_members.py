import pytest

from tabfit.models.regression import fit_linear
from tabfit.models.store import save_model
from tabfit.operators.encoding import FeatureColumns
from tabfit.plans.members import jobs, sql
from tests import brute_force
from tests.support import Tables, assert_same_rows, make_lines_df

FEATURE_NAMES = jobs.FEATURES.numeric
LABEL = "yearly_amount_spent"


def fit_reference_model(tables: Tables) -> tuple[brute_force.LeastSquares, list[dict]]:
    rows = brute_force.filter_complete(
        tables.rows("shop_members"), [*FEATURE_NAMES, LABEL]
    )
    return brute_force.LeastSquares(rows, LABEL, FEATURE_NAMES), rows


def training_errors(tables: Tables) -> tuple[int, float, float, float]:
    model, rows = fit_reference_model(tables)
    _, mse, rmse = brute_force.errors(model.residuals(rows))
    return len(rows), mse, rmse, 1 - mse / brute_force.to_vector(rows, LABEL).var()


def residual_rows(tables: Tables) -> list[tuple]:
    model, rows = fit_reference_model(tables)
    pairs = zip(rows, model.predict(rows))
    return [
        (row["member_id"], row[LABEL], prediction, row[LABEL] - prediction)
        for row, prediction in pairs
    ]


def test_coefficients_and_training_metrics(tables):
    metrics = training_errors(tables)
    expected = [
        (*term, *metrics)
        for term in fit_reference_model(tables)[0].coefficients.items()
    ]
    assert_same_rows(tables.run(jobs.member_spend_job), expected)


def test_residuals_are_computed_for_all_complete_member_rows(tables):
    assert_same_rows(
        tables.run(jobs.member_spend_residuals), residual_rows(tables), 1e-8
    )


def test_largest_residuals_are_ranked_by_absolute_value(tables):
    top_residuals = sorted(
        residual_rows(tables), key=lambda row: (-abs(row[3]), row[0])
    )[:100]
    expected = [(rank, *row) for rank, row in enumerate(top_residuals, start=1)]
    assert_same_rows(tables.run(jobs.member_largest_residuals), expected)


def test_label_leakage_gives_a_perfect_fit(tables):
    n, _, rmse, r2 = training_errors(tables)
    expected = [("without_label", n, None, rmse, r2), ("with_label", n, 1.0, 0.0, 1.0)]
    assert_same_rows(tables.run(jobs.member_spend_leakage_check), expected)


def test_label_leakage_is_rejected_by_default():
    with pytest.raises(ValueError, match="yearly_amount_spent is also a feature"):
        jobs.with_label_as_feature(jobs.SPENDING_PROBLEM)


def test_exported_members_are_scored_regardless_of_id_and_label(tables):
    model, _ = fit_reference_model(tables)
    lines = [
        row for row in tables.rows("export_lines") if row["dataset"] == "shop_members"
    ]
    headers = {row["file_id"]: row["raw_line"] for row in lines if row["line_no"] == 1}
    expected = []
    for row in lines:
        if row["line_no"] > 1 and row["file_id"] in headers:
            sep = ";" if ";" in headers[row["file_id"]] else ","
            fields = brute_force.split_csv(row["raw_line"], sep)
            features = {
                name: brute_force.parse(text, "double")
                for name, text in zip(FEATURE_NAMES, fields[1:])
            }
            if len(fields) == 6 and None not in features.values():
                member_id = brute_force.parse(fields[0], "bigint")
                expected.append(
                    (row["line_id"], member_id, model.predict([features])[0])
                )
    assert_same_rows(tables.run(jobs.member_export_scores), expected)


def test_scoring_error_lists_missing_feature_columns(small_tables, folder):
    train_df = small_tables.spark.range(5).selectExpr(
        "id AS shoe_size", "double(id * id) AS label"
    )
    model = fit_linear(train_df, FeatureColumns(numeric=("shoe_size",)))
    save_model(small_tables.spark, model, f"{folder}/model")
    lines_df = small_tables.frame("export_lines")
    with pytest.raises(ValueError, match="Missing columns: shoe_size"):
        jobs.score_member_exports(lines_df, f"{folder}/model", f"{folder}/scores")


def test_files_with_missing_or_reordered_columns_are_quarantined_with_reason(
    small_tables, folder
):
    spark = small_tables.spark
    model = jobs.fit_spending_model(small_tables.frame("shop_members"))
    save_model(spark, model, f"{folder}/model")
    session, app, website, years = jobs.FEATURE_HEADERS
    headers = [
        (session, app, website, years),
        (session, website, app, years),
        ("Shoe Size",) * 4,
    ]
    files = [[",".join(["Id", *columns, "Spent"]), "7,1,2,3,4,"] for columns in headers]
    lines_df = make_lines_df(spark, *files)
    scores = jobs.score_member_exports(lines_df, f"{folder}/model", f"{folder}/scores")
    assert_same_rows(scores.accepted.select("file_id", "member_id"), [(1, 7)])
    assert_same_rows(
        scores.quarantined.select("file_id", "reason"),
        [
            (2, "the header lacks or has moved: time_on_app,time_on_website"),
            (3, f"the header lacks or has moved: {','.join(FEATURE_NAMES)}"),
        ],
    )


def test_feature_rows_match_reference_sql(tables):
    tables.assert_matches_sql(jobs.member_export_feature_rows, sql.FEATURE_ROWS)


def test_feature_rows_are_parsed_with_per_file_headers(spark, folder):
    columns = [*jobs.FEATURE_HEADERS, jobs.LABEL_HEADER]
    lines_df = make_lines_df(
        spark,
        [",".join(columns), "1,2,3,4,5", "1,2,x,4,5", "1,2,3,4,5,6"],
        [";".join(["Note", *reversed(columns)]), '"a;b";5;4;3;2;1'],
        [",".join([columns[0], *columns[:-1]]), "1,2,3,4,5"],
    )
    outputs = jobs.assemble_member_exports(lines_df, folder).tables
    assert_same_rows(
        outputs["feature_rows"],
        [(line_id, 5.0, [1.0, 2.0, 3.0, 4.0]) for line_id in (2, 6)],
    )
    reason = (
        "the header lacks: Yearly Amount Spent; the header repeats: Avg Session Length"
    )
    assert_same_rows(outputs["refused_files"], [(3, reason)])
    assert_same_rows(
        outputs["quarantine"].select("line_id", "reason"),
        [
            (3, "invalid fields: Time on Website"),
            (4, "expected 5 fields, found 6"),
            (8, reason),
        ],
    )
    assert (outputs["input_preview"].count(), outputs["assembled_preview"].count()) == (
        1,
        2,
    )
