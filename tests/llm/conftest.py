import pytest

from barlytics.session import fallback_settings


@pytest.fixture
def scattered(spark, sliced):
    """Force small inputs to span multiple Arrow batches and partitions and use salted joins."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with fallback_settings(spark, settings):
        yield
