import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.linalg import SparseVector

from tabfit.sources.datasets import Dataset
from tabfit.sources.readers import read_csv, read_libsvm
from tests.support import assert_same_rows, write_files

PEOPLE = Dataset(
    "people",
    {"person_id": "bigint", "full_name": "string", "body_height": "double"},
    aliases={"name": "full_name"},
)


def test_columns_are_strings_unless_types_are_inferred(spark, tmp_path):
    path = write_files(tmp_path, ["no,note", '007,"a, ""b"""'])
    assert_same_rows(read_csv(spark, path), [("007", 'a, "b"')])
    assert read_csv(spark, path, infer_types=True).dtypes == [
        ("no", "int"),
        ("note", "string"),
    ]


def test_rows_with_extra_fields_fail_even_if_one_column_is_selected(spark, tmp_path):
    path = write_files(tmp_path, ["a,b", "0,1.5,2.5"])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, path).select("a").collect()


def test_explicit_schema_can_define_column_missing_from_header(spark, tmp_path):
    path = write_files(tmp_path, ["a;b", "0;1.5;2.5"])
    df = read_csv(spark, path, {"row_no": "int", "a": "double", "b": "double"}, sep=";")
    assert_same_rows(df, [(0, 1.5, 2.5)])


@pytest.mark.parametrize("infer_types", [False, True])
def test_files_with_inconsistent_column_order_are_rejected(
    spark, tmp_path, infer_types
):
    path = write_files(
        tmp_path, ["person_id,body_height", "1,2"], ["body_height,person_id", "2,3"]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        PEOPLE.from_csv(spark, path, infer_types).collect()


def test_header_with_unnamed_column_is_accepted(spark, tmp_path):
    path = write_files(tmp_path, [",person_id,name", "0,7,Ann"])
    assert_same_rows(PEOPLE.from_csv(spark, path), [("0", 7, "Ann")])


def test_libsvm_indices_are_converted_to_zero_based(spark, tmp_path):
    path = write_files(tmp_path, ["1.5 1:2 3:4", "-1 2:5"])
    first, second = read_libsvm(spark, path).orderBy("label", ascending=False).collect()
    assert tuple(first) == (1.5, SparseVector(3, [0, 2], [2, 4]))
    assert tuple(second) == (-1, SparseVector(3, [1], [5]))
    assert read_libsvm(spark, path, n_features=10).first().features.size == 10


@pytest.mark.parametrize("infer_types", [False, True])
def test_dataset_matches_columns_by_normalized_name_or_alias(
    spark, tmp_path, infer_types
):
    path = write_files(
        tmp_path, ["Body Height,Name,PERSON_ID,Pet", "1.8,Ann,1,cat", "NaN,,2,"]
    )
    df = PEOPLE.from_csv(spark, path, infer_types).select(*PEOPLE.types, "pet")
    assert_same_rows(df, [(1, "Ann", 1.8, "cat"), (2, None, float("nan"), None)])


def test_surrogate_keys_are_generated_when_key_column_is_missing(spark, tmp_path):
    path = write_files(tmp_path, ["name,body_height", "Ann,1.8", "Bo,1.7", "Ann,1.8"])
    key_counts_df = (
        PEOPLE.from_csv(spark, path).groupBy("person_id", "full_name").count()
    )
    assert_same_rows(
        key_counts_df.drop("person_id"), [("Ann", 1), ("Ann", 1), ("Bo", 1)]
    )
