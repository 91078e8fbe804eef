import pytest
from pyspark.sql import functions as F

from tabfit.tables.lookup import salted_join
from tests.support import assert_same_rows, settings

# Prevent Spark from broadcasting the lookup table or splitting skewed partitions through AQE.
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("common_key", [7, None])
def test_salted_join_distributes_skewed_key_across_partitions(spark, common_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(common_key)).otherwise(F.col("id"))
    skewed_df = spark.range(8000).withColumn("key", join_key)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], "id", "left", rows_per_salt=50
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id().alias("task")).count().collect()
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max(size for _, size in partition_sizes) < 8000 / 4


def test_salted_join_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError, match="inner or a left"):
        salted_join(spark.range(1), spark.range(1), ["id"], "id", "full")
