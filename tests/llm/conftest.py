import pytest


@pytest.fixture(scope="module")
def small_batches(spark):
    """Use small Arrow batches so that groups and state span batch boundaries, as they do on a large corpus."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
