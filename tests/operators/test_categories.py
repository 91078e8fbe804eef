import pytest
from pyspark.sql import functions as F

from tabfit.operators.categories import (
    category_index,
    learn_categories,
    report_unseen_categories,
    with_category_index,
)
from tabfit.tables.bounded import create_local_df
from tabfit.tables.lookup import lookup_join
from tabfit.tables.numbering import with_row_index
from tests.support import assert_same_rows, physical_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def words(spark):
    values = ["z", "z", "😀", "ﬁ", "", "A", "a", None]
    return create_local_df(spark, enumerate(values), "id int, word string")


def test_categories_are_ordered_by_frequency_then_code_point(words):
    expected_order = ["z", "", "A", "a", "ﬁ", "😀"]
    assert list(learn_categories(words, ["word"])["word"]) == expected_order
    index_df = category_index(words, ["id", "word"]).filter("feature = 'word'")
    assert_same_rows(
        index_df.select("category_index", "category"), enumerate(expected_order)
    )


def test_category_limit_is_enforced_before_collect(words):
    with pytest.raises(ValueError, match="more than 5 categories"):
        learn_categories(words, ["word"], limit=5)


def test_null_and_unseen_values_follow_keep_skip_or_error_policy(words):
    train_df = words.filter("id < 3")

    def collect_indices(unseen_policy: str) -> list[int]:
        indexed_df = with_category_index(words, train_df, "word", "id", unseen_policy)
        return [row.word_index for row in indexed_df.orderBy("id").collect()]

    assert collect_indices("keep") == [0, 0, 1, 2, 2, 2, 2, 2]
    assert collect_indices("skip") == [0, 0, 1]
    with pytest.raises(Exception, match="Null or unseen category of word"):
        collect_indices("error")


def test_unseen_report_lists_feature_for_empty_input(words):
    empty_df = words.withColumn("split", F.lit("train")).limit(0)
    assert_same_rows(
        report_unseen_categories(empty_df, ["word"]), [("word", 0, 0, 0, 0)]
    )


def test_row_index_is_contiguous_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = with_row_index(spark.range(5000), [F.desc("id")], "position")
    assert len(indexed_df.inputFiles()) > 1
    assert_same_rows(indexed_df, [(n, 4999 - n) for n in range(5000)])


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr), spark.range(
        20_000
    ).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(spark, skewed, how):
    df, lookup_df = skewed
    with settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        joined_df = lookup_join(
            df, lookup_df, ["key"], "id", how, max_broadcast_bytes=0, rows_per_salt=100
        )
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_small_lookup_table_is_broadcast_without_shuffle(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        plan = physical_plan(lookup_join(*skewed, ["key"], "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
