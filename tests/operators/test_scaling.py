from tabfit.operators.moments import MAX_MOMENT_COLUMNS
from tabfit.operators.scaling import ColumnScaler
from tabfit.tables.bounded import create_local_df
from tests.support import assert_same_rows

SCHEMA = "count int, constant double"


def test_holdout_rows_are_scaled_with_training_statistics(spark):
    train_df = create_local_df(spark, [(0, 0.1), (2, 0.1), (4, 0.1)], SCHEMA)
    holdout_df = create_local_df(spark, [(0, 5.0), (-3, 0.1)], SCHEMA)
    scaled_df = holdout_df.select(ColumnScaler.fit(train_df, train_df.columns).scaled())
    assert_same_rows(scaled_df, [([0.0, 0.0],), ([-1.5, 0.0],)])


def test_stddev_is_zero_for_single_row_or_empty_input(spark):
    single_row_df = create_local_df(spark, [(7, 0.1)], SCHEMA)
    for train_df in (single_row_df, single_row_df.limit(0)):
        assert ColumnScaler.fit(train_df, train_df.columns).deviations == {
            "count": 0,
            "constant": 0,
        }


def test_scaler_supports_more_columns_than_covariance_matrix_limit(spark):
    columns = [f"x{i}" for i in range(MAX_MOMENT_COLUMNS + 1)]
    rows = [[factor * i for i in range(len(columns))] for factor in (-1, 0, 1)]
    train_df = create_local_df(
        spark, rows, ", ".join(f"{name} int" for name in columns)
    )
    assert list(ColumnScaler.fit(train_df, columns).deviations.values()) == list(
        range(len(columns))
    )
