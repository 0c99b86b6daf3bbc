import pytest

from stintwise.session import override_settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Force multiple shuffle partitions, since coalescing small inputs into one would hide partitioning bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, settings):
        yield
