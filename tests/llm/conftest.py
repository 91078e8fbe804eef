import os

import pytest
from pyspark.sql import SparkSession

from tests.support import Tables


@pytest.fixture(scope="session")
def large_tables(spark: SparkSession) -> Tables:
    """Tables with enough documents to evaluate a model on a held-out set."""
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
