import operator
from collections import Counter

from pyspark import TaskContext

from tabfit.tables.summaries import tree_aggregate


def test_tree_aggregate_merges_at_most_fan_in_summaries_per_task(spark):
    def count_rows(batches):
        yield Counter(rows=sum(map(len, batches)))

    def merge(left, right):
        task_context = TaskContext.get()
        return (
            left
            + right
            + Counter([task_context.taskAttemptId() if task_context else "caller"])
        )

    merge_counts = tree_aggregate(
        spark.range(100, numPartitions=11), count_rows, merge, fan_in=3
    )
    assert merge_counts.pop("rows") == 100
    assert merge_counts.total() == 10 and max(merge_counts.values()) == 2


def test_tree_aggregate_returns_none_for_empty_input(spark):
    assert (
        tree_aggregate(spark.range(0), lambda batches: map(len, batches), operator.add)
        is None
    )
