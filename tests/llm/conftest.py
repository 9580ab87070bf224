import random

import pytest

from tickflow import session


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def as_if_large(spark):
    """Simulate a large dataset: disable auto-broadcast joins and partition coalescing, and use small Arrow batches."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        "spark.sql.shuffle.partitions": "3",
    }
    with session.temporarily(spark, spark_conf):
        yield
