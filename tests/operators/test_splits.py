from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabfit.operators.sampling import downsample_to_minority, stratified_sample
from tabfit.operators.splits import (
    split_by_key_hash,
    with_hash_split,
    with_random_split,
)
from tests import brute_force
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def numbers(spark):
    return spark.range(-500, 1500).withColumn("square", F.col("id") * F.col("id"))


def test_hash_buckets_are_reproducible_outside_spark(numbers):
    expected = [(key, brute_force.hash_bucket(key)) for key in range(-500, 1500)]
    assert_same_rows(with_hash_split(numbers, ["id"]).select("id", "bucket"), expected)


def test_splits_are_disjoint_and_cover_the_input(numbers):
    splits = split_by_key_hash(
        numbers, ["id", "square"], {"a": 1, "b": 1, "c": 2}, seed=1
    )
    assert_same_rows(splits["a"].union(splits["b"]).union(splits["c"]), numbers)
    assert splits["c"].count() == pytest.approx(1000, abs=100)
    assert "Exchange" not in physical_plan(splits["a"])


def test_weight_normalization_preserves_split_boundaries(numbers):
    fraction_split_df = with_hash_split(numbers, ["id"], {"a": 0.1, "b": 0.2, "c": 0.7})
    assert_same_rows(
        fraction_split_df, with_hash_split(numbers, ["id"], {"a": 10, "b": 20, "c": 70})
    )


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": -1, "b": 2}, {"a": 0, "b": 0}])
def test_invalid_weights_are_rejected(numbers, weights):
    with pytest.raises(ValueError, match="weights"):
        with_random_split(numbers, weights)


def test_random_split_depends_on_seed_not_partitioning(numbers):
    split_df = with_random_split(numbers)
    assert_same_rows(with_random_split(numbers.repartition(7)), split_df)
    assert with_random_split(numbers, seed=1).exceptAll(split_df).count() > 500


def test_weights_are_not_rounded_to_whole_percentages(spark):
    splits = split_by_key_hash(spark.range(40_000), ["id"], {"train": 995, "test": 5})
    assert splits["test"].count() == pytest.approx(200, abs=50)


def test_hash_split_preserves_existing_bucket_and_split_columns(numbers):
    df = numbers.withColumns({"bucket": F.lit("mine"), "split": F.col("square")})
    splits = split_by_key_hash(df, ["id"])
    assert_same_rows(splits["train"].union(splits["test"]), df)


def test_random_split_assigns_duplicate_rows_independently(spark):
    df = spark.range(30_000).selectExpr("nullif(id % 3, 0) AS kind", "'mine' AS copy")
    split_df = with_random_split(df)
    assert_same_rows(split_df.drop("split"), df)
    train_fractions_df = split_df.groupBy("kind").agg(
        F.avg((F.col("split") == "train").cast("int"))
    )
    assert [fraction for _, fraction in train_fractions_df.collect()] == pytest.approx(
        [0.7] * 3, abs=0.02
    )


def test_random_split_avoids_skew_on_heavily_duplicated_rows(spark):
    split_df = with_random_split(spark.range(600_000).selectExpr("id % 3 AS kind"))
    rows_per_file = [
        n for _, n in split_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 600_000 and max(rows_per_file) < 150_000


@pytest.fixture
def lopsided(spark):
    label_expr = "CASE WHEN id < 3 THEN NULL WHEN id < 103 THEN 'rare' ELSE 'common' END AS label"
    return spark.range(20_000).selectExpr("id", label_expr)


def test_stratified_sample_takes_min_of_quota_and_stratum_size(lopsided):
    sample = stratified_sample(lopsided, ["label"], 50).collect()
    assert Counter(row.label for row in sample) == {None: 3, "rare": 50, "common": 50}
    assert len({row.id for row in sample}) == len({row[1:] for row in sample}) == 103


def test_low_oversampling_factor_does_not_change_sample(lopsided):
    low_oversampling_df = stratified_sample(lopsided, ["label"], 50, oversampling=0.1)
    assert_same_rows(low_oversampling_df, stratified_sample(lopsided, ["label"], 50))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS id", "0 AS label")
    assert 60 < stratified_sample(df, ["label"], 300).filter("id = -1").count() < 140


def test_downsampling_returns_no_rows_when_a_class_is_missing(lopsided):
    assert downsample_to_minority(lopsided, "label", ["common", "absent"]).count() == 0
