"""Fixtures for the corpus operator tests."""

import pytest

_MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def many_tasks(spark, low_limits):
    """Spread small tables over all shuffle partitions, with salted joins and no broadcasts."""
    for name, value in _MULTI_PARTITION_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in _MULTI_PARTITION_SETTINGS:
        spark.conf.unset(name)
